from __future__ import annotations

import re

from pyspark.sql import functions as F

from blockflow.llm.benchmark_overlap import covered_words, drop_contaminated, find_overlap
from tests.llm.conftest import invented_text


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items):
    """Covered word places and ids of the items of which a window occurs."""
    text, covered, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        length = min(len(item), 10)
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else set()
        for i in range(len(text) - length + 1):
            if tuple(text[i:i + length]) in windows:
                covered |= set(range(i, i + length))
                ids.add(str(item_id))
    return len(covered), sorted(ids)


def test_hits_equal_brute_force(spark, odd_documents, no_documents):
    passage = invented_text(7, 47).split()  # the text of one document
    items = [(1, " ".join(passage[5:30])), (2, " ".join(passage[20:29])), (3, " ".join(passage[10:21]).upper()),
             (4, "one"), (5, "One, two: THREE!"), (6, None), (7, "..."), (8, "x " * 12), (9, invented_text(500, 30)),
             (10, " ".join(passage[5:30])), (11, " ".join(passage[30:36] + ["other"] + passage[36:42]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    extra = [(900, " - ".join(["start", *passage[3:16], "end"]), None, None, None, None, None)]
    documents = odd_documents.union(spark.createDataFrame(extra, odd_documents.schema))
    texts = {(r["doc_id"], r["text"]) for r in documents.collect()}
    rows = find_overlap(documents, benchmark).withColumn("n_hit", covered_words(F.col("windows"))).collect()
    assert len(rows) == documents.count()
    found = {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in rows}
    assert found == {(i, len(words(t)), n, tuple(ids)) for i, t in texts for n, ids in [brute_force(t, items)]}
    assert any(n for _, _, n, _ in found)

    clean = drop_contaminated(documents, benchmark)
    assert clean.schema == documents.schema
    removing = [item for item in items if len(words(item[1])) >= 8]
    left = {(r["doc_id"], r["text"]) for r in clean.collect()}
    assert left == {t for t in texts if not brute_force(t[1], removing)[0]}
    assert any(brute_force(text, items)[0] for _, text in left)  # holds a short item only
    assert drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()
    assert find_overlap(no_documents, benchmark).count() == 0
