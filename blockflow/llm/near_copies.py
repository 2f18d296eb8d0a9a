"""Near-duplicates by an LSH forest over MinHash signatures.

A document is its set of five-word shingles. Equal sets are one node. For every node 64 minimum
hashes are taken and dealt to eight orders; in each order the nodes are sorted by their hashes. Nodes
that agree on many leading hashes stand together there, however many others agree on the first few:
sorting looks as deep into the hashes as each region needs. Each node is compared with its next
neighbours in every order. Pairs whose signatures agree often enough are confirmed on their full sets,
and confirmed links are joined into components.

Hashes alone can't tell texts made from one template from near copies. Each node therefore also has a
sketch: every shingle flips one of its bits, so the bits in which two sketches differ show how many
shingles the sets don't share. Only pairs that pass both tests are confirmed.

Where more nodes share a leading hash than are compared, as in a large family of texts made from one
template, near copies can stand too far apart. Such nodes are joined once more, on their rarest
shingles: two sets that are similar enough share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.llm import text_arrays
from blockflow.llm.bitmaps import key_bitmap, may_hold
from blockflow.llm.rows import drop_repeats, join_rows, keep_rows
from blockflow.session import drop_stages, stage_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
ORDERS, DEPTH = 8, 8
NEIGHBOURS = 32
# Two near copies share their first hash in at least this many orders, but for one pair in ten thousand.
SHARED_ORDERS = 2
SKETCH_WORDS = 8  # of 64 bits
LEADING_BYTES = 2 * DEPTH + 2
RARITY_BITS = 20
ROW = ("doc_id", "text_hash")

_TEXT_BITS = 14  # of a sort key; the other 50 bits are the shingle's
_WORD_BYTES = text_arrays.white_space_words()
_random = np.random.default_rng(64)
_FLIPS = _random.integers(0, 1 << 63, ORDERS * DEPTH, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 62, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def find_near_copies(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles and component_id.

    Documents are linked if 100 * |shared shingles| >= least_percent * |all their shingles|, and
    component_id is the smallest doc_id that links reach. A text of fewer than five words is one
    shingle; null, empty and blank texts have none and are linked with nothing. Equal rows get equal
    results; a null doc_id is never a component_id where a component has another. An empty table
    gives an empty result.
    """
    return _grouped(documents, least_percent).drop("stays")


def _grouped(documents: DataFrame, least_percent: int) -> DataFrame:
    """The near copies with `stays`, true for one doc_id and text of each component."""
    signature = F.arrow_udf(_signatures, "struct<n_shingles:long,node:binary,hashes:binary,sketch:array<long>>")
    signed = stage_table(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), signature(F.col("text")).alias("signature"))
        .select(*ROW, "signature.*"), "signatures")
    # Copies of a set are one node, so a text that many rows repeat is looked at once.
    nodes = stage_table(
        signed.where("n_shingles > 0").groupBy("node")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), *ROW)).alias("row"), F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
             F.any_value("n_shingles").alias("n_shingles"), F.any_value("hashes").alias("hashes"),
             F.any_value("sketch").alias("sketch")), "shingle-sets")
    # Next neighbours first: what their links join is not compared again, else every node of a large group
    # of near copies would be a candidate with all its neighbours.
    following = stage_table(_neighbours(nodes.withColumn("component", F.col("node")), least_percent, 1)
                            .where("b IS NOT NULL").select("a", "b"), "next-neighbours")
    following_sets = _full_sets(_ends(following), nodes, documents)
    links = stage_table(_confirmed(following, following_sets, least_percent), "next-links")
    labels = _joined_components(nodes.select("node", F.col("node").alias("component")), links)
    drop_stages(following, following_sets, links)

    compared = stage_table(_neighbours(nodes.join(labels, "node"), least_percent, NEIGHBOURS), "compared-neighbours")
    candidates = compared.where("b IS NOT NULL").select("a", "b")
    crowded = stage_table(compared.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("orders"))
                          .where(F.col("orders") >= SHARED_ORDERS).select("node"), "crowded")
    sets = _full_sets(_ends(candidates).union(crowded), nodes, documents)
    links = stage_table(_confirmed(candidates, sets, least_percent), "links")
    labels = _joined_components(labels, links)
    # Read twice, and in fewer and larger parts than the join has, so that counts of shingles add up early.
    crowded_sets = stage_table(sets.join(crowded, "node"), "crowded-sets")
    far = stage_table(_confirmed(_sharing_rare_shingles(crowded_sets, nodes, labels, least_percent), sets,
                                 least_percent), "far-links")
    drop_stages(compared, crowded, crowded_sets, sets)
    members = nodes.join(_joined_components(labels, far), "node")
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("row").alias("first"),
                                                F.sum("copies").alias("documents"))
    grouped = stage_table(members.select("node", "component").join(smallest.where("documents > 1"), "component")
                          .select("node", "component_id", "first"), "components")
    drop_stages(nodes, links, far)
    # A text without shingles has no node; its own hash keeps such rows spread over the join.
    alone = F.unhex(F.md5(F.concat_ws(":", "doc_id", "text_hash")))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return (signed.select(*ROW, "n_shingles", F.coalesce("node", alone).alias("node"))
            .join(grouped, "node", "left")
            .select(*ROW, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    (F.isnull("first") | is_first).alias("stays")))


def least_agreement(least_percent: int) -> float:
    """Pairs at that similarity agree on a smaller share of hashes less than once in ten thousand."""
    share = least_percent / 100
    return share - 4 * (share * (1 - share) / (ORDERS * DEPTH)) ** 0.5


def most_differing_bits(sizes, least_percent: int, exp=np.exp, sqrt=np.sqrt, least=np.minimum):
    """Sketches of a pair at that similarity differ in more bits less than once in ten thousand.

    `sizes` is the size of both sets together, in numpy or, with Spark's functions, as a column. As
    many shingles as two sets don't share flip a bit each, and some of them flip one back.
    """
    bits = 64 * SKETCH_WORDS
    unshared = sizes * ((100 - least_percent) / (100 + least_percent))
    share = (1 - exp(unshared * (-2 / bits))) / 2
    return least(unshared, share * bits + 4 * sqrt(share * (1 - share) * bits)) + 1e-6


def drop_near_copies(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row of each component, one with the smallest doc_id, with the columns as they are."""
    def kept(rows: DataFrame) -> DataFrame:
        rows = drop_repeats(rows)
        dropped = _grouped(rows.select("doc_id", "text"), least_percent).where(~F.col("stays")).select(*ROW)
        rows = rows.withColumn("text_hash", F.xxhash64("text"))
        return join_rows(rows, dropped, ROW, "left_anti")

    return keep_rows(documents, ("doc_id", "text"), kept)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b); the component is its smallest node.

    Each round merges every node into the smallest among itself and its neighbours, and goes on with the
    links between merged nodes, so a group in which all are linked is done after one or two. In long
    chains at least half the nodes go in a round, unless the order of names follows the chain.
    """
    labels = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        merged = stage_table(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                             .select("node", F.least("node", "least").alias("into")), "merged-nodes")
        between = links.select("a", "b")
        for end in ("a", "b"):
            between = (between.join(merged.withColumnsRenamed({"node": end, "into": f"into_{end}"}), end)
                       .drop(end).withColumnRenamed(f"into_{end}", end))
        following = stage_table(between.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                                .distinct(), "links-between")
        if labels is None:
            labels = merged.withColumnRenamed("into", "component")
        else:
            before = labels
            labels = stage_table(labels.join(merged.withColumnRenamed("node", "component"), "component", "left")
                                 .select("node", F.coalesce("into", "component").alias("component")), "labels")
            drop_stages(before, merged, links)
        if following.isEmpty():
            return labels
        links = following


def _joined_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every node in `labels` (node, component) once further links (a, b) are added."""
    if links.isEmpty():
        return labels
    for end in ("a", "b"):
        links = (links.join(labels.withColumnsRenamed({"node": end, "component": f"component_{end}"}), end)
                 .drop(end).withColumnRenamed(f"component_{end}", end))
    joined = connected_components(stage_table(links.where("a != b").distinct(), "links-of-components"))
    return stage_table(
        labels.join(joined.toDF("component", "into"), "component", "left")
        .select("node", F.coalesce("into", "component").alias("component")), "labels")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b"))


def _neighbours(nodes: DataFrame, least_percent: int, neighbours: int) -> DataFrame:
    """Pairs (a, b) of nodes near each other in some order whose signatures and sketches agree often enough.

    Nodes of one component are not paired, nor are nodes more than `neighbours` places apart.
    A row without b names a node and an order in which it was not compared with all that share its first hash.
    """
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))
    # Two bytes a hash to sort by, four of the first; one is enough to compare.
    leading = F.substring("hashes", F.col("order") * LEADING_BYTES + 1, F.lit(LEADING_BYTES))
    marks = F.substring("hashes", ORDERS * LEADING_BYTES + 1, ORDERS * DEPTH)
    ordered = (nodes.select("node", "component", "n_shingles", "hashes", "sketch", orders.alias("order"))
               .select("order", leading.alias("leading"), "node", "component", "n_shingles", marks.alias("marks"), "sketch")
               .repartitionByRange("order", "leading", "node").sortWithinPartitions("order", "leading", "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        border = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            before = 0 if kept is None else len(kept)
            rows = rows if kept is None else pa.concat_tables([kept, rows])
            yield from _compared(rows, before, least_percent, neighbours)
            run = _first_hashes(rows)
            border = run[0] if border is None else border
            # Nodes too far apart, and those whose run may have begun in the partition before.
            second = np.arange(max(before, neighbours + 1), len(rows))
            second = second[run[second] == run[second - neighbours - 1]]
            yield _alone(rows, np.union1d(np.union1d(second, second - neighbours - 1), np.flatnonzero(run == border)))
            kept = rows.slice(max(len(rows) - neighbours - 1, 0))
        if kept is not None:  # the last run may go on in the next partition
            run = _first_hashes(kept)
            yield _alone(kept, np.flatnonzero(run == run[-1]))

    return ordered.mapInArrow(compare, "a binary, b binary, order int").distinct()


def _first_hashes(rows: pa.Table) -> np.ndarray:
    """Order and first hash of each row as one number."""
    first = np.frombuffer(b"".join(leading[:4] for leading in rows["leading"].to_pylist()), dtype=">u4")
    return rows["order"].to_numpy().astype(np.int64) << 32 | first


def _alone(rows: pa.Table, places: np.ndarray) -> pa.RecordBatch:
    places = pa.array(places.astype(np.int64))
    nodes, orders = (rows[name].combine_chunks().take(places) for name in ("node", "order"))
    return pa.RecordBatch.from_arrays([nodes.cast(pa.binary()), pa.nulls(len(nodes), pa.binary()), orders.cast(pa.int32())],
                                      ["a", "b", "order"])


def _compared(rows: pa.Table, before: int, least_percent: int, neighbours: int) -> Iterator[pa.RecordBatch]:
    """Pairs among sorted rows of which the second is new, that is from row `before` on."""
    order, size = rows["order"].to_numpy(), rows["n_shingles"].to_numpy()
    marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), dtype=np.uint8).reshape(len(rows), ORDERS * DEPTH)
    sketches = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), SKETCH_WORDS)
    nodes = rows["node"].combine_chunks()
    component = np.frombuffer(b"".join(rows["component"].to_pylist()), dtype="S16")
    for distance in range(1, neighbours + 1):
        second = np.arange(max(before, distance), len(rows))
        first = second - distance
        close = (order[first] == order[second]) & (component[first] != component[second]) & (100 * np.minimum(size[first], size[second])
                                                   >= least_percent * np.maximum(size[first], size[second]))
        first, second = first[close], second[close]
        differing = np.bitwise_count(sketches[first] ^ sketches[second]).sum(axis=1)
        agree = differing <= most_differing_bits(size[first] + size[second], least_percent)
        first, second = first[agree], second[agree]
        agree = (marks[first] == marks[second]).mean(axis=1) >= least_agreement(least_percent)
        first, second = nodes.take(pa.array(first[agree])), nodes.take(pa.array(second[agree]))
        pairs = [(a, b) if a < b else (b, a) for a, b in zip(first.to_pylist(), second.to_pylist())]
        if pairs:
            yield pa.RecordBatch.from_arrays([*(pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)),
                                              pa.nulls(len(pairs), pa.int32())], ["a", "b", "order"])


def _full_sets(named: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """(node, set) with all shingles of each node in `named`."""
    wanted = stage_table(
        named.distinct().join(nodes.select("node", "row.doc_id", "row.text_hash"), "node"), "compared-documents")
    text_hash = F.xxhash64("text")
    sets = (documents.select("doc_id", text_hash.alias("text_hash"),
                             _shingles(key_bitmap(wanted.select("text_hash")))(text_hash, F.col("text")).alias("set"))
            .where(F.col("set").isNotNull()))
    found = stage_table(join_rows(sets, wanted, ROW).select("node", "set").dropDuplicates(["node"]), "compared-sets")
    drop_stages(wanted)
    return found


def _confirmed(candidates: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The candidate pairs that are similar enough on their full shingle sets."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (candidates.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .where(100 * shared >= least_percent * (F.size("set_a") + F.size("set_b") - shared))
            .select("a", "b"))


def _sharing_rare_shingles(sets: DataFrame, nodes: DataFrame, labels: DataFrame, least_percent: int) -> DataFrame:
    """All pairs (a, b) of these sets that can be similar enough and are in different components.

    With the shingles of every set in one common order, the first that two sets share stands early in
    both: behind it must be left as many shingles as they have to share. Rare ones come first in that
    order, so few sets meet in most of them.
    """
    rare = _rare_shingles(_rarity(sets), least_percent)
    places = stage_table(
        sets.join(labels, "node")
        .select("node", "component", F.size("set").alias("size"),
                F.posexplode(rare(F.col("set"))).alias("place", "shingle")), "rare-shingles")
    # One side of each pair is outside the component that has most of a shingle's sets, so a large
    # group of near copies is not compared with itself.
    largest = (places.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("sets"))
               .groupBy("shingle").agg(F.max_by("component", "sets").alias("largest"), F.count(F.lit(1)).alias("components"))
               .where("components > 1").select("shingle", "largest"))
    shared = stage_table(places.join(largest, "shingle").join(nodes.select("node", "sketch"), "node"), "shared-shingles")
    one, other = shared.where("component != largest").alias("one"), shared.alias("other")
    left = F.least(F.col("one.size") - F.col("one.place"), F.col("other.size") - F.col("other.place"))
    differing = sum((F.bit_count(F.col("one.sketch")[i].bitwiseXOR(F.col("other.sketch")[i])) for i in range(SKETCH_WORDS)),
                    F.lit(0))
    most = most_differing_bits(F.col("one.size") + F.col("other.size"), least_percent, F.exp, F.sqrt, F.least)
    pairs = stage_table(
        one.join(other, (F.col("one.shingle") == F.col("other.shingle"))
                 & (F.col("one.component") != F.col("other.component")) & (differing <= most)
                 & ((100 + least_percent) * left >= least_percent * (F.col("one.size") + F.col("other.size"))))
        .select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b"))
        .distinct(), "far-candidates")
    drop_stages(places, shared)
    return pairs


def _rarity(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of `2 ** RARITY_BITS` buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy()
            total += np.bincount(values & ((1 << RARITY_BITS) - 1), minlength=len(total))
        filled = np.flatnonzero(total)
        for first in range(0, len(filled), 1 << 16):
            some = filled[first:first + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = (sets.select("set").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    rarity = np.zeros(1 << RARITY_BITS, dtype=np.uint32)
    rarity[counts["bucket"].to_numpy()] = np.minimum(counts["n"].to_numpy(), (1 << 32) - 1)
    return rarity


def _rare_shingles(rarity: np.ndarray, least_percent: int):
    """A column function: the first shingles of each set by rarity, of which similar sets share one."""
    @F.arrow_udf("array<long>")
    def rare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in batches:
            rows = []
            for values in sets:
                values = values.values.to_numpy()
                order = np.lexsort((values, rarity[values & ((1 << RARITY_BITS) - 1)]))
                rows.append(values[order[:len(values) - -(-least_percent * len(values) // 100) + 1]])
            yield pa.array(rows, pa.list_(pa.int64()))

    return rare.asNondeterministic()


def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Set size, a 128-bit key of the set, its minimum hashes (those to sort by, then a byte of each) and its sketch."""
    for texts in batches:
        sizes, keys, hashes, sketches = [], [], [], []
        for _, data, offsets in text_arrays.slices(texts):
            values, bounds = _shingle_sets(data, offsets)
            size = np.diff(bounds)
            filled = np.flatnonzero(size)
            key = np.column_stack([_set_sums(values, bounds, salt) for salt in (1, 2)])
            least = np.empty((len(filled), len(_FLIPS)), dtype=np.uint64)
            for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS) if len(filled) else ()):
                least[:, i] = np.minimum.reduceat((values ^ flip) * factor, bounds[:-1][filled])
            least = text_arrays.mix(least)
            by_order = least.reshape(len(filled), ORDERS, DEPTH)
            leading = np.concatenate([_bytes(by_order[:, :, :1] >> np.uint64(32), ">u4"),
                                      _bytes(by_order[:, :, 1:] >> np.uint64(48), ">u2")], axis=2)
            marks = np.concatenate([leading.reshape(len(filled), -1), least.astype(np.uint8)], axis=1)
            sketch = _sketches(values, bounds[:-1][filled])
            sizes.append(size)
            of_text = dict(zip(filled.tolist(), range(len(filled))))
            keys += [key[i].tobytes() if i in of_text else None for i in range(len(size))]
            hashes += [marks[of_text[i]].tobytes() if i in of_text else None for i in range(len(size))]
            sketches += [sketch[of_text[i]] if i in of_text else None for i in range(len(size))]
        sizes = np.concatenate(sizes) if sizes else np.empty(0, dtype=np.int64)
        yield pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), pa.array(keys, pa.binary()),
                                          pa.array(hashes, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                                         names=["n_shingles", "node", "hashes", "sketch"])


def _bytes(values: np.ndarray, kind: str) -> np.ndarray:
    """The last axis of `values` as bytes of numbers of that kind."""
    return np.ascontiguousarray(values.astype(kind)).view(np.uint8)


def _sketches(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bits that are set where an odd number of a set's shingles fall."""
    sketch = np.zeros((len(starts), SKETCH_WORDS), dtype=np.uint64)
    place = text_arrays.mix(values + np.uint64(3 << 52)) % np.uint64(64 * SKETCH_WORDS)
    bit = np.uint64(1) << (place & np.uint64(63))
    for word in range(SKETCH_WORDS if len(starts) else 0):
        sketch[:, word] = np.bitwise_xor.reduceat(np.where(place >> np.uint64(6) == word, bit, np.uint64(0)), starts)
    return sketch.view(np.int64)


def _shingles(wanted: np.ndarray):
    """A column function: the shingle set of texts whose hash may be wanted, else null."""
    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_hashes, texts in batches:
            needed = may_hold(wanted, text_hashes.to_numpy(zero_copy_only=False))
            rows: list = [None] * len(texts)
            places = np.flatnonzero(needed)
            for first, data, offsets in text_arrays.slices(texts.take(pa.array(places))):
                values, bounds = _shingle_sets(data, offsets)
                for i, place in enumerate(places[first:first + len(offsets) - 1]):
                    rows[place] = values[bounds[i]:bounds[i + 1]].view(np.int64)
            yield pa.array(rows, pa.list_(pa.int64()))

    # Else Spark would run the function once more to filter on its result.
    return shingles.asNondeterministic()


def _shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted: text i has values[bounds[i]:bounds[i+1]]."""
    words = text_arrays.find_words(data, offsets, _WORD_BYTES)
    hashes, counts = text_arrays.hash_words(words), words.counts
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    runs = text_arrays.hash_runs(hashes, SHINGLE_WORDS)
    whole = text_arrays.run_starts(words.bounds, SHINGLE_WORDS, len(hashes))[:len(runs)]
    values, owners = [runs[whole]], [texts[:len(runs)][whole]]
    for length in range(1, SHINGLE_WORDS):
        short = words.bounds[:-1][counts == length]
        values.append(text_arrays.hash_runs(hashes, length)[short])
        owners.append(texts[short])
    owner_bits = np.uint64(64 - _TEXT_BITS)
    keyed = np.sort((np.concatenate(owners) << owner_bits) | (np.concatenate(values) >> np.uint64(_TEXT_BITS)))
    distinct = np.ones(len(keyed), dtype=bool)
    distinct[1:] = keyed[1:] != keyed[:-1]
    keyed = keyed[distinct]
    bounds = np.searchsorted(keyed >> owner_bits, np.arange(len(counts) + 1, dtype=np.uint64))
    return keyed & ((np.uint64(1) << owner_bits) - np.uint64(1)), bounds


def _set_sums(values: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(text_arrays.mix(values + np.uint64(salt << 52)), out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
