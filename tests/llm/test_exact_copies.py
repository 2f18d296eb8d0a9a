from __future__ import annotations

from collections import defaultdict

from blockflow.llm.exact_copies import drop_exact_copies, mark_exact_copies


def test_groups_equal_brute_force(odd_documents):
    rows = [(r["doc_id"], r["text"] or "") for r in odd_documents.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = sorted(((i, max((x for x in groups[t] if x is not None), default=None), len(groups[t]))
                       for i, t in rows), key=str)
    # Few buckets make texts of different content meet in them.
    for bits in (2, 20):
        found = mark_exact_copies(odd_documents.select("doc_id", "text"), bucket_bits=bits, prefix_chars=4).collect()
        assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=str) == expected
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_drop_keeps_columns_and_one_document_of_each_text(odd_documents, no_documents):
    kept = drop_exact_copies(odd_documents)
    assert kept.schema == odd_documents.schema
    texts = [r["text"] or "" for r in kept.collect()]
    assert set(texts) == {r["text"] or "" for r in odd_documents.collect()}
    assert len(texts) == len(set(texts))
    assert drop_exact_copies(no_documents).count() == 0


def test_one_row_stays_of_copies_with_equal_or_no_doc_id(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "y"), (None, "d e f", "x"), (None, "d e f", "x"), (None, "", "x"),
            (None, None, "x"), (None, "a b c", "x"), (2, "g", "x")]
    kept = drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept) == [("", None), ("a b c", 1), ("d e f", None), ("g", 2)]
