from __future__ import annotations

import random
import re
from itertools import combinations

from blockflow.llm import near_copies
from blockflow.llm.near_copies import connected_components, drop_near_copies, find_near_copies
from tests.llm.conftest import invented_text


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    """(doc_id, set size, smallest doc_id reachable) over all pairs."""
    sets = [shingles(text) for _, text in rows]
    part = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        shared = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * shared >= 85 * len(sets[i] | sets[j]) and part[i] != part[j]:
            old, new = part[i], part[j]
            part = [new if p == old else p for p in part]
    least = {}
    for (doc_id, _), p in zip(rows, part):
        if doc_id is not None:
            least[p] = min(doc_id, least.get(p, doc_id))
    return sorted(((i, len(s), least.get(p)) for (i, _), s, p in zip(rows, sets, part)), key=str)


def edited_copies(seed: int, count: int, words: int, edits: int) -> list[str]:
    made = random.Random(seed)
    base = invented_text(seed, words).split()
    texts = []
    for i in range(count):
        copy = list(base)
        for _ in range(made.randint(0, edits)):
            copy[made.randrange(len(copy))] = f"edit{made.randint(0, 9999)}"
        texts.append(" ".join(copy))
    return texts


def test_components_equal_brute_force(spark, odd_documents, no_documents):
    copies = [*edited_copies(1, 30, 300, 4), *edited_copies(2, 12, 90, 1), *edited_copies(3, 10, 700, 12)]
    extra = spark.createDataFrame([(1000 + i, t, None, None, None, None, None) for i, t in enumerate(copies)],
                                  odd_documents.schema)
    documents = odd_documents.union(extra)
    found = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in find_near_copies(documents, 85).collect()),
                   key=str)
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    expected = brute_force(rows)
    assert found == expected

    kept = drop_near_copies(documents, 85)
    assert kept.schema == documents.schema
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, least in expected if i is None or i == least}
    assert find_near_copies(no_documents).count() == 0


def test_long_chains_are_one_component(spark):
    made = random.Random(3)
    names = made.sample(range(10_000), 400)
    links = [(min(a, b), max(a, b)) for a, b in zip(names[:250], names[1:250])]
    links += [(min(a, b), max(a, b)) for a, b in zip(names[250:], names[251:])]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: min(names[:250]) if i < 250 else min(names[250:]) for i, n in enumerate(names)}


def test_near_copies_far_apart_in_a_large_family_are_linked(spark):
    # Texts made from one template are less alike than near copies; some have one near copy each.
    made = random.Random(5)
    template = invented_text(77, 200).split()
    texts = []
    for i in range(3000):
        text = list(template)
        for place in made.sample(range(0, 200, 8), 4):
            text[place] = f"own{i}x{place}"
        texts.append(text)
    for i in range(600):
        copy = list(texts[i])
        for place in made.sample(range(4, 200, 8), 3):
            copy[place] = f"copy{i}x{place}"
        texts.append(copy)
    sets = [shingles(" ".join(text)) for text in texts]
    pairs = {(i, 3000 + i) for i in range(600)
             if 100 * len(sets[i] & sets[3000 + i]) >= 85 * len(sets[i] | sets[3000 + i])}
    assert len(pairs) > 400
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in find_near_copies(documents.repartition(4), 85).collect()}
    assert [pair for pair in sorted(pairs) if found[pair[0]] != found[pair[1]]] == []


def test_texts_that_are_four_fifths_alike_are_near_copies(spark):
    text = invented_text(31, 204).split()  # 200 shingles, of which each changed word takes five
    changed = [f"changed{i}" if i in (20, 60, 100, 140) else word for i, word in enumerate(text)]
    documents = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in drop_near_copies(documents).collect()] == [1]
    assert drop_near_copies(documents, 85).count() == 2


def test_one_row_stays_of_near_copies_with_equal_or_no_doc_id(spark):
    first, second = (invented_text(seed, 100) for seed in (41, 42))
    rows = [(7, first), (7, first), (7, first + " more"), (None, first + " other"), (None, second),
            (None, second + " more"), (None, second)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"].startswith(first), r["doc_id"]) for r in kept) == [(False, None), (True, 7)]


def test_large_groups_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    words = invented_text(7, 200).split()
    rows = [(i, " ".join([*words[:i % 200], f"changed{i}", *words[i % 200 + 1:]])) for i in range(400)]
    compared, confirmed = [], near_copies._confirmed

    def counted(candidates, *others):
        compared.append(candidates.count())
        return confirmed(candidates, *others)

    monkeypatch.setattr(near_copies, "_confirmed", counted)
    found = near_copies.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}
    assert sum(compared) <= near_copies.ORDERS * len(rows)
