from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from blockflow.llm.source_mix import mix_sources, take_mix


def shared_out(sizes: dict) -> dict:
    """Targets by repeated sharing: what a source can't give goes to those with room, by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    targets = dict.fromkeys(order, 0.0)
    left, open_ = float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        shares = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s, share in shares.items():
            targets[s] += share
            if targets[s] >= 3 * sizes[s]:
                left += targets[s] - 3 * sizes[s]
                targets[s] = 3.0 * sizes[s]
                open_.discard(s)
    return targets


def test_targets_and_taken_words(spark, odd_documents):
    extra = [(1000 + i, "w " * (i % 17 + 1), "xx", f"big{i % 3}", True, b"", 0) for i in range(3000)]
    documents = odd_documents.union(spark.createDataFrame(extra, odd_documents.schema))
    rows = documents.collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, largest = Counter(), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += size(r["text"])
        largest[r["source"]] = max(largest[r["source"]], size(r["text"]))
    targets = shared_out(sizes)

    mixed = mix_sources(documents.select("doc_id", "text", "source")).collect()
    assert len(mixed) == len(rows)
    taken = Counter()
    for r in mixed:
        assert r["size"] == size(r["text"]) and r["source_size"] == sizes[r["source"]] and 0 <= r["copies"] <= 3
        assert r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += r["size"] * r["copies"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source], source


def test_mix_repeats_documents_and_keeps_columns(odd_documents, no_documents):
    documents = odd_documents.drop("size")
    copies = {(r["doc_id"], r["text"]): r["copies"] for r in
              mix_sources(documents.select("doc_id", "text", "source")).collect()}
    times = Counter((r["doc_id"], r["text"]) for r in documents.collect())
    mixed = take_mix(documents)
    assert mixed.schema == documents.schema
    found = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert found == Counter({k: n * times[k] for k, n in copies.items() if n})
    assert take_mix(odd_documents).schema == odd_documents.schema
    assert take_mix(no_documents).count() == 0
