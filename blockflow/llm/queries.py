"""Reports of the training-data operators over stored tables, one row per document.

Each function reads the tables it needs from `data_dir` and returns counts and digests of what its
operator found, so that results can be compared between runs without storing texts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.llm import (benchmark_overlap, chat_format, exact_copies, language_id, license_templates, manifest,
                           near_copies, periodic_runs, personal_data, quality_ranking, repeated_passages, source_mix,
                           token_counts)
from blockflow.llm.rows import full_text
from blockflow.session import stage_table
from blockflow.sources.tables import read_table

TOKEN_LIMIT = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"
NEAR_COPY_PERCENT = 85
LANGUAGE_FOLDS, QUALITY_FOLDS = (5, 0), (4, 2)  # (folds, the one held out)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the values' spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds `TOKEN_LIMIT`."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", F.octet_length(full_text()).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), model).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of the formatted conversations, read back from the formatted text and its loss mask."""
    formatted = chat_format.format_conversations(conversations).select(
        "conv_id", chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.trained_text(F.col("segments")).alias("trained"))
    turns = chat_format.read_turns(F.col("formatted"))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of its group of equal texts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = exact_copies.mark_exact_copies(documents.withColumn("text_sha256", F.sha2(full_text(), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes from each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return source_mix.mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording per document: places of short references, and the labels of all wording."""
    documents = read_table(spark, data_dir, "documents")
    scanned = documents.select("doc_id", license_templates.license_places(F.col("text")).alias("scan")).select(
        "doc_id", "scan.*")
    references = [t.name for t in license_templates.REFERENCES]
    base = F.filter("places", lambda p: p["template"].isin(references))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    longest = F.coalesce(F.array_max(F.transform("places", lambda p: p["end"] - p["start"])), F.lit(0))
    return scanned.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"), F.array_max(F.col("base")["start"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        # Longer wording leaves less doubt.
        (1 - 1 / (1 + longest)).cast("double").alias("score"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = benchmark_overlap.find_overlap(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))
    hit = benchmark_overlap.covered_words(F.col("windows"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("windows") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _held_out(*LANGUAGE_FOLDS)
    samples = language_id.sample_languages(documents.where(~held_out))
    predicted = language_id.predict_language(F.col("text"), samples)
    return documents.select("doc_id", held_out.alias("held_out"), predicted.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its shingles and the smallest document that near-duplicate links reach."""
    found = near_copies.find_near_copies(read_table(spark, data_dir, "documents"), NEAR_COPY_PERCENT)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels that are not held out."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", quality_ranking.text_features(F.col("text")).alias("features"))
    documents = stage_table(documents.withColumn("held_out", _held_out(*QUALITY_FOLDS)), "text-features")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_ranking.learn_quality(documents.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = documents.select("doc_id", "held_out", model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.PASSING_SCORE).cast("int"))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per document that long repeated passages cover, and a digest of what is left without them."""
    cut = repeated_passages.cut_repeated_passages(read_table(spark, data_dir, "documents"))
    n_bytes, left = F.octet_length("text").cast("long"), F.octet_length("remaining")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - left).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))


def manifest_proofs(documents: DataFrame, received: str = "text") -> DataFrame:
    """For each document its leaf, its proof's digest, and whether the received text leads to the root."""
    proven = manifest.document_manifest(documents, received)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_digests(F.col("path")), 256).alias("proof_sha256"),
        manifest.folded(F.col("received_leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_report(documents: DataFrame) -> DataFrame:
    """Number of periodic runs per document, the one that repeats most often, and digests of all results."""
    found = documents.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Compared as fractions: length / period of the one against the other.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from; a null doc_id always does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))
