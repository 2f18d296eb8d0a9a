from __future__ import annotations

from collections import Counter

from blockflow.llm.repeated_passages import PASSAGE_BYTES, cut_repeated_passages
from tests.llm.conftest import invented_text


def brute_force(texts):
    """For each text its repeated spans and the bytes outside them."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + PASSAGE_BYTES] for text in texts for i in range(len(text) - PASSAGE_BYTES + 1))
    found = []
    for text in texts:
        spans = []
        for start in range(len(text) - PASSAGE_BYTES + 1):
            if counts[text[start:start + PASSAGE_BYTES]] > 1:
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = start + PASSAGE_BYTES
                else:
                    spans.append([start, start + PASSAGE_BYTES])
        kept = b"".join(text[a:b] for a, b in zip([0, *[s[1] for s in spans]], [*[s[0] for s in spans], len(text)]))
        found.append(([tuple(span) for span in spans], kept))
    return found


def passages():
    """Made-up texts that share passages of all lengths around the least one, also within themselves."""
    shared = invented_text(1000, 900)
    at = lambda seed: invented_text(seed, 60)
    yield from (at(2000 + n) + shared[n:2 * n] + at(3000 + n) for n in (398, 399, 400, 401, 402, 700, 1500))
    yield from (at(4000 + n) + shared[:2000 + n] + at(5000 + n) for n in range(3))  # copies with other surroundings
    edited = shared[:1500] + "#" + shared[1501:]
    yield from (edited, edited, shared[:2500] + shared[100:900], "é" * 700, "ü" + "é" * 300, "ab" * 500, "b" + "ab" * 300)


def test_cuts_equal_brute_force(spark, odd_documents, no_documents):
    added = spark.createDataFrame(enumerate(passages(), 10_000), "doc_id long, text string")
    documents = odd_documents.where("doc_id IS NULL OR doc_id != 307").unionByName(added, allowMissingColumns=True)
    rows = documents.select("doc_id", "text").collect()
    expected = [(row["doc_id"], row["text"] or "", spans, kept)
                for row, (spans, kept) in zip(rows, brute_force([row["text"] for row in rows]))]
    found = [(row["doc_id"], row["text"], [tuple(span) for span in row["spans"]], bytes(row["remaining"]))
             for row in cut_repeated_passages(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(spans) > 0 for _, _, spans, _ in found) > 12
    assert cut_repeated_passages(no_documents).count() == 0
