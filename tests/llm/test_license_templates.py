from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from blockflow.llm.license_templates import REFERENCES, Template, license_places

# Made-up texts with licence lines.
TEXTS = [
    "Released under the MIT License. Under the  MIT-license, again; under the mitlicense not.",
    "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0, cc by nc", None, "", "...", "under the",
    "x " * 5_000 + "under the mit license", "under under the mit license license é under\nthe\nMIT\nLicense",
    "GNU General Public License, version 3", "GNU Lesser General Public License as published by the Free Software "
    "Foundation, either version 2", "GNU General Public Licence, version 3",
]


def test_references_equal_brute_force(spark, odd_documents, no_documents):
    documents = spark.createDataFrame([(t,) for t in TEXTS], "text string").union(odd_documents.select("text"))
    for row in documents.select("text", license_places(F.col("text"), REFERENCES).alias("scan")).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        expected = sorted((i, i + len(t.wording.split()), t.label) for t in REFERENCES for i in range(len(words))
                          if words[i:i + len(t.wording.split())] == t.wording.split())
        assert row["scan"]["n_words"] == len(words)
        assert sorted((p["start"], p["end"], p["label"]) for p in row["scan"]["places"]) == expected
    assert no_documents.select(license_places(F.col("text"))).count() == 0


@pytest.mark.parametrize("text, end", [
    ("a b c", 3), ("a x b c", 4), ("a x y b c", 5), ("a x y z b c", None), ("a b opt ional c", 5),
    ("a b opt c", None), ("a b", None), ("a c", None),
])
def test_optional_and_replaceable_regions(spark, text, end):
    template = Template("test", "label", "a {2} b [opt ional] c")
    places = spark.createDataFrame([(text,)], "text string").select(
        license_places(F.col("text"), (template,))["places"].alias("places")).first()["places"]
    assert [p["end"] for p in places] == ([] if end is None else [end])


def test_notices_give_labels(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(
        "text", license_places(F.col("text"))["places"]["label"].alias("labels")).collect()
    labels = {r["text"]: set(r["labels"]) for r in rows}
    assert [labels[t] for t in TEXTS[-3:]] == [{"gpl"}, {"gpl"}, set()]
