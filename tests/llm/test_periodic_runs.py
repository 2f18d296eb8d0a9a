from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from blockflow.llm.periodic_runs import find_runs
from blockflow.llm.queries import run_report


def brute_force(text):
    """Number of words, runs (start, length, period) and the text without repeats."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            long = len(run) >= max(24, 3 * period)
            if long and not any(run[p:] == run[:-p] for p in range(1, period)):
                runs.append((start, len(run), period))
                dropped |= set(range(start + period, end))
            start = max(end - period, start + 1)
    return len(words), sorted(runs, key=lambda r: (r[0], r[2])), " ".join(
        word for i, word in enumerate(words) if i not in dropped)


def stuttering_texts():
    """Made-up texts of few different words in which stretches repeat, overlap and touch."""
    made = random.Random(13)
    for _ in range(600):
        variety, size = made.choice([1, 2, 2, 3, 5, 40]), made.randint(0, 120)
        words = [f"w{made.randrange(variety)}" for _ in range(size)]
        for _ in range(made.randint(0, 2) if size else 0):
            start, period = made.randrange(size), made.randint(1, 12)
            for i in range(start + period, min(size, start + made.randint(3, 6) * period)):
                words[i] = words[i - period]
        yield made.choice([" ", "\n\t "]).join(words) + made.choice(["", " "])
    yield " ".join(["to be or not to be"] * 50 + ["End"] + ["a b c"] * 8)
    yield "A a " * 20


def test_runs_equal_brute_force(spark, odd_documents):
    texts = [(i, text) for i, text in enumerate(stuttering_texts())]
    short = odd_documents.where("doc_id IS NULL OR doc_id NOT IN (308, 309)").select("doc_id", "text")
    documents = short.union(spark.createDataFrame(texts, "doc_id long, text string"))
    rows = documents.select("text", find_runs(F.col("text")).alias("found")).select("text", "found.*").collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert (row["n_words"], [tuple(run) for run in row["runs"]], row["collapsed"]) == brute_force(row["text"])
    assert sum(len(row["runs"]) > 1 for row in rows) > 5


def test_report_names_the_run_that_repeats_most(spark, no_documents):
    text = " ".join(["x y"] * 12 + ["and"] + ["z"] * 24 + ["then"] + ["q"] * 24)
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 25, 24, 1, 24000)
    empty = run_report(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert empty["n_runs"] == 0 and empty["start"] is None and empty["runs_sha256"] == empty["collapsed_sha256"]
    assert run_report(no_documents).count() == 0
