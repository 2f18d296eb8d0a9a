from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from blockflow.llm.bitmaps import rows_that_may_join
from blockflow.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.conftest import invented_text

# Every address and number here is made up for the tests.
TEXTS = [
    "Mail ann.b+c@mail.example.com, x@y@z.org or a@b.c%d@e.f now", "10.0.0.255 and 1.2.3.256 1.2.3.4.5.6.7.8 001.02.3.4",
    "Card 4111 1111 1111 1111 or 4111-1111-1111-1112; 5500000000000004", "+49 (30) 1234-5678 9 +1 5 +44 20 7946 0958.",
    "é😀 ann@example.org é 192.168.1.1", "@ a@ @b.c a@b a@b. a@b.c", "9" * 60_000, "a." * 30_000 + "@x.y", None, "",
    "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9", "+" * 50 + "1 234 567 8901", "1." * 20_000, "mail ann@example.org " * 300,
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute_force(text):
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (form, right)) in enumerate(forms.items())
             for m in re.finditer(form, text) if right(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    rows = [(2000 + i, t, None, None, None, None, None) for i, t in enumerate(TEXTS)]
    return odd_documents.union(spark.createDataFrame(rows, odd_documents.schema))


def test_values_equal_brute_force(documents, no_documents):
    # Runs of 60,000 characters make the plain patterns quadratic in Python as well; they hold no value.
    texts = {(r["doc_id"], r["text"]) for r in documents.collect()}
    found = find_personal_data(documents).collect()
    assert len(found) == documents.count()
    spans = {(r["doc_id"], tuple(tuple(s) for s in r["spans"])) for r in found}
    assert spans == {(i, tuple(brute_force(t or "") if len(t or "") < 20_000 or "mail" in t or t.startswith("1.") else
                               [("email", 0, 60_004)] if "@" in t else ())) for i, t in texts}
    assert find_personal_data(no_documents).count() == 0


def test_terms_that_stand_only_beside_one_value_are_masked(spark):
    beside = [f"{invented_text(i, 8)} the plumber zorblatt reads bob@example.org the {invented_text(50 + i, 8)}"
              for i in range(6)]
    others = [f"the plumber {invented_text(100 + i, 20)} the" for i in range(200)]
    rows = spark.createDataFrame(list(enumerate([*beside, *others])), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(rows).collect()}
    assert len(masked) == len(rows.collect())
    for i, text in enumerate(beside):
        assert masked[i] == text.replace("zorblatt", "").replace("reads", "").replace("bob@example.org", "[EMAIL]")
    assert all(masked[len(beside) + i] == text for i, text in enumerate(others))


def test_terms_anywhere_in_a_text_with_the_value_are_masked(spark):
    # Made-up texts: the name stands far from the address, before it or behind it, and the first text has a
    # capital that becomes longer in lower case.
    far = [invented_text(300 + i, 60, "aeioubcd") for i in range(6)]
    beside = [f"{'\u0130 ' * (i == 0)}Zorblatt {text} bob@example.org {text[::-1]} ZORBLATT" for i, text in enumerate(far)]
    others = [f"{text} {text[::-1]} {i}" for i in range(40) for text in far]
    rows = spark.createDataFrame(list(enumerate([*beside, *others])), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(rows).collect()}
    for i, text in enumerate([*beside, *others]):
        assert masked[i] == re.sub("zorblatt", "", text, flags=re.IGNORECASE).replace("bob@example.org", "[EMAIL]")


def test_only_column_expressions_are_used(documents, capsys):
    find_personal_data(documents).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Python" not in plan and "Arrow" not in plan


def test_rows_are_kept_if_their_key_occurs(spark):
    keys = [-(1 << 63), -65, -64, -1, 0, 1, 63, 64, (1 << 63) - 1]
    rows = spark.createDataFrame([(key,) for key in [*keys, None, 2, 65, -2]], "key long")
    wanted = spark.createDataFrame([(key,) for key in [*keys, keys[0], None]], "key long")
    assert sorted(row.key for row in rows_that_may_join(rows, wanted, "key").collect()) == sorted(keys)
    assert rows_that_may_join(rows, wanted.limit(0), "key").count() == 0
