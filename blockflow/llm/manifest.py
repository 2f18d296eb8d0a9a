"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each of them.

Every document is a leaf, the SHA-256 of its fields. The documents of a language form a tree in which
`FAN_OUT` consecutive digests are hashed into their parent, and the languages' own digests form one
more tree. Whoever holds its root can check a single document with the digests that stand beside its
path, and needs no other document.

A tree is cut into aligned blocks of `BLOCK` nodes. Each block keeps a level as one string, the
digests of its nodes in hexadecimal digits one after the other. All digests are equally wide, so
substrings at fixed places give the nodes to hash into a parent, and those that stand before and after
a node on its path. The digests of the blocks are the nodes of the next round, which has `BLOCK` times
fewer of them. No task holds more than whole blocks, however large a language is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.llm.rows import join_rows
from blockflow.session import stage_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT, BLOCK_LEVELS = 8, 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
DIGEST_CHARS = 64
RUN_CHARS = FAN_OUT * DIGEST_CHARS

# Partition number and row number in a generated row id.
_ROW_BITS = 33


def document_manifest(documents: DataFrame, received: str = "text") -> DataFrame:
    """One row per document: doc_id, leaf, received_leaf, path, subroot and root.

    `subroot` is the digest of the document's language and `root` that of all documents. `path` has,
    for each level from the leaf to the root, the digests before and after the one to be proven; it
    is empty for a document without any neighbour. `received_leaf` is the leaf with the text of the
    column `received` instead, such as a copy that came over the network.

    In a language documents ascend by doc_id, null first, and those with equal doc_id by leaf; equal
    rows have a leaf each. Languages ascend by their UTF-8 bytes, null first. An empty table gives an
    empty result.
    """
    leaves = documents.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), _leaf().alias("digest"),
        _leaf(text=received).alias("received_leaf"))
    leaves = _numbered(leaves).select(
        "tree", "place", "digest", F.struct(F.col("key").alias("doc_id"), "received_leaf").alias("item"))
    blocks = _blocks(leaves)
    above = _above(blocks)
    languages = _numbered(above.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"),
                                                          F.col("top").alias("digest")))
    languages = _blocks(languages.select("tree", "place", "digest", F.col("key").alias("item")))
    roots = _nodes(languages, _above(languages)).select(
        F.col("item").alias("tree"), F.col("path").alias("language_path"), F.col("top").alias("root"))
    above = join_rows(above, roots, ["tree"]).withColumn("path", F.concat("path", "language_path"))
    return _nodes(blocks, above, "root").select(
        "item.doc_id", F.col("digest").alias("leaf"), "item.received_leaf", "path", F.col("top").alias("subroot"),
        "root")


def proof_digests(path: Column) -> Column:
    """All digests of a proof as one text, from the leaf's neighbours to those of its language."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by the digests beside its path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _leaf(**replaced: str) -> Column:
    """Digest of all fields; each is hashed with its length, so that no two documents read the same."""
    parts = []
    for field in FIELDS:
        value = F.col(replaced.get(field, field)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds `place`, counted from 0 in each tree by key and digest."""
    order = ("tree", "key", "digest")
    ordered = stage_table(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    ordered = ordered.withColumn("part", F.shiftright("row", _ROW_BITS))
    # A row for each partition of each tree.
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("nodes"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.col("first") - F.coalesce(F.sum("nodes").over(earlier), F.lit(0)))
                         .alias("offset"))
    return join_rows(ordered, parts, ["tree", "part"]).withColumn("place", F.col("row") - F.col("offset")).drop(
        "row", "part", "offset")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes (tree, place, digest, item): each level as one string, and the block's digest."""
    node = F.struct("place", "digest", "item")
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(node)).alias("nodes"))
    size = F.size("nodes")
    # Only a tree's first block can be the whole tree, and a small tree has fewer levels.
    own_levels = sum((size > FAN_OUT ** level).cast("int") for level in range(BLOCK_LEVELS))
    levels = F.when(F.col("block") > 0, BLOCK_LEVELS).otherwise(own_levels)
    grouped = grouped.withColumn("levels", levels).withColumn(
        "level_0", F.array_join(F.col("nodes")["digest"], "").cast("binary"))
    for level in range(BLOCK_LEVELS):
        grouped = grouped.withColumn(f"level_{level + 1}", _parents(F.col(f"level_{level}")))
    digest = F.element_at(F.array(*[f"level_{level}" for level in range(BLOCK_LEVELS + 1)]), F.col("levels") + 1)
    return stage_table(grouped.withColumn("digest", digest.cast("string")).drop(f"level_{BLOCK_LEVELS}"), "tree-blocks")


def _parents(level: Column) -> Column:
    """The level above: a digest of each `FAN_OUT` consecutive ones, the last of which may be fewer."""
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(RUN_CHARS))
    return F.array_join(F.transform(starts, lambda start: F.sha2(F.substring(level, start, F.lit(RUN_CHARS)), 256)),
                        "").cast("binary")


def _above(blocks: DataFrame) -> DataFrame:
    """(tree, block, path, top): the way from each block's digest to the digest of its tree."""
    if blocks.where("block > 0").isEmpty():
        no_path = F.array().cast("array<struct<before:string,after:string>>")
        return blocks.select("tree", "block", no_path.alias("path"), F.col("digest").alias("top"))
    higher = _blocks(blocks.select("tree", F.col("block").alias("place"), "digest", F.col("block").alias("item")))
    return _nodes(higher, _above(higher)).select("tree", F.col("item").alias("block"), "path", "top")


def _nodes(blocks: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """(tree, digest, item, path, top) of each node, and further columns of `above`."""
    joined = join_rows(blocks, above.select("tree", "block", "path", "top", *more), ["tree", "block"])

    def proven(node: Column, number: Column) -> Column:
        beside = F.array(*[_beside(F.col(f"level_{level}"), F.floor(number / FAN_OUT ** level).cast("int"))
                           for level in range(BLOCK_LEVELS)])
        return F.struct(node["digest"].alias("digest"), node["item"].alias("item"),
                        F.concat(F.slice(beside, F.lit(1), F.col("levels")), F.col("path")).alias("path"))

    return joined.select("tree", "top", *more, F.inline(F.transform("nodes", proven)))


def _beside(level: Column, number: Column) -> Column:
    """The digests that stand before and after a node among those hashed with it."""
    run, own = number - number % FAN_OUT, (number % FAN_OUT) * DIGEST_CHARS
    before = F.substring(level, run * DIGEST_CHARS + 1, own)
    after = F.substring(level, (number + 1) * DIGEST_CHARS + 1, F.lit(RUN_CHARS - DIGEST_CHARS) - own)
    return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))
