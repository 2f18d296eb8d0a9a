from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from blockflow.llm import manifest
from blockflow.llm.queries import manifest_proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The root, and for each leaf the digests before and after its path, level by level."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(places):
            first = place - place % 8
            paths[i].append(("".join(digests[first:place]), "".join(digests[place + 1:first + 8])))
            places[i] = place // 8
        digests = [digest(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0], paths


def brute_force(rows):
    """Sorted (doc_id, leaf, subroot, root, proof digest, folded root) of all rows."""
    languages = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in languages:
        leaves = sorted(((r["doc_id"], leaf(r, r["text"]), leaf(r, r["received"])) for r in rows if r["lang"] == lang),
                        key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((leaves, *tree([r[1] for r in leaves])))
    root, tops = tree([subroot for _, subroot, _ in trees])
    found = []
    for (leaves, subroot, paths), top in zip(trees, tops):
        for (doc_id, own, reached), path in zip(leaves, paths):
            path = path + top
            for before, after in path:
                reached = digest(before, reached, after)
            found.append((doc_id, own, subroot, root, digest(*(b + a for b, a in path)), reached))
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [1, 3])  # small blocks need several rounds for a tree
def test_proofs_equal_brute_force(spark, odd_documents, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    many = spark.range(0, 150).select(
        (F.col("id") + 1000).alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"),
        F.when(F.col("id") < 10, F.concat(F.lit("é"), "id")).otherwise("xx").alias("lang"), F.lit("s").alias("source"))
    documents = (odd_documents.unionByName(many, allowMissingColumns=True)
                 .withColumn("n_chars", F.length("text")).withColumn("path", F.lit("another column"))
                 .withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))))
    proofs = manifest_proofs(documents, "received")
    rows = proofs.collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == brute_force(documents.collect())
    assert {r["verified"] for r in rows} == {True, False}
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in rows)


def test_single_and_no_documents(spark, no_documents):
    fields = "doc_id long, source string, lang string, n_chars long, text string"
    one = manifest_proofs(spark.createDataFrame([(None, None, None, None, None)], fields)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == digest("-----") and one["verified"]
    assert one["proof_sha256"] == digest()
    assert manifest_proofs(no_documents.withColumn("n_chars", F.lit(1))).count() == 0
