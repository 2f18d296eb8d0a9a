"""From raw documents to a training mix, in five stages.

    spark-submit corpus_pipeline.py /data/corpus /data/mixed.parquet

Each stage reads what the one before it kept, drops or repeats documents, and leaves their columns as
they are. Stages are written as Parquet in the cluster's shared folder, so a lost executor costs no
more than the stage that runs.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from blockflow.llm.benchmark_overlap import drop_contaminated
from blockflow.llm.exact_copies import drop_exact_copies
from blockflow.llm.language_id import drop_unidentified
from blockflow.llm.near_copies import drop_near_copies
from blockflow.llm.source_mix import take_mix
from blockflow.session import build_session, stage_table
from blockflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled documents show, such as those without letters."""
    return drop_unidentified(docs, docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source weight; a document that the mix repeats stands in it several times."""
    return take_mix(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
