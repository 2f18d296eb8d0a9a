"""Documents that the tests of this folder share. All texts and values in them are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, hashes binary, size long"


def invented_text(seed: int, words: int, alphabet: str = "aeioubcdlmnrst") -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices(alphabet, k=made.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """(doc_id, text): plain texts, copies, near copies, and everything that tends to go wrong."""
    plain = [(i, invented_text(i, 40 + i)) for i in range(20)]
    words = plain[3][1].split()
    near = [(100 + i, " ".join([*words[:-i], f"changed{i}"])) for i in (1, 2)]
    return [
        *plain, *near,
        (200, plain[0][1]), (201, plain[0][1]), (201, plain[0][1]),  # copies, one of them repeated as a row
        (300, None), (301, ""), (302, "   \n\t "), (303, "one"), (304, "ONE two three"), (None, "no id at all"),
        (None, None), (305, "!!! ??? 123"), (306, "日本語 のテキスト 😀 ß É"), (307, "a" * 50_000),
        (308, invented_text(99, 30_000)), (309, "x " * 2_000),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd rows, with further columns named like ones that operators add."""
    rows = [(i, text, "xx" if n % 3 else None, f"s{n % 4}" if n % 5 else None, True, b"1", 7)
            for n, (i, text) in enumerate(odd_rows())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
