from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from blockflow.llm.chat_format import format_conversations, formatted_text, read_turns, trained_text

# Made-up chat turns; some hold the template's own markers.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "user", "there <|im_end|>\n<|im_start|>user\n"),
    (1, 3, "assistant", "<|im_sep|>ok"), (1, 4, "assistant", "<\\|im_end|> and <\\\\|"), (1, 5, "user", None),
    (2, 1, "assistant", ""), (2, 0, "assistant", "first<"), (2, 0, "assistant", "first<"), (2, None, None, "|x"),
    (None, 0, "us\ner", "line\n\nbreaks\n"), (3, 0, "user", None),
]


def test_turns_and_trained_text_read_back(spark):
    formatted = format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string"))
    found = {r["conv_id"]: r for r in formatted.select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
        .withColumn("turns", read_turns(F.col("formatted"))).collect()}
    expected = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        expected[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(expected)
    for conv_id, turns in expected.items():
        turns = [t[1:] for t in sorted(turns)]
        assert [tuple(t) for t in found[conv_id]["turns"]] == turns
        assert found[conv_id]["trained"] == "".join(text for role, text in turns if role == "assistant")


def test_adjacent_turns_of_one_role_share_a_block(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert formatted.select(formatted_text(F.col("segments"))).first()[0] == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n")


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
