"""Personal data in texts, and the terms that would give it away once it is masked.

Emails, IP addresses, card and phone numbers are found by their form. Masking them is not enough if
other words of a text occur with hardly anything but one value: such a word still tells whose value it was,
wherever it stands in the text. So the corpus is counted: in how many texts a term occurs, and in how many
together with one value. From that follows which share of the information about the value the term
discloses. Terms above a first threshold are generalised, above a second removed.

Everything is made of column expressions, joins and grouped counts; a bitmap keeps texts out of the joins
that have no part in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm.bitmaps import rows_that_may_join
from blockflow.llm.rows import full_text, join_rows
from blockflow.session import stage_table

# Forms of the values, in the order in which spans with one start are listed. Quantifiers that can
# give nothing back are possessive, and a match starts at the beginning of its run of characters or
# where the match before it ended: the same matches as without, in linear time and without recursion.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
GENERALISED, REMOVED = "related", "revealing"

# Texts in which a value has the same characters around it count as copies of one statement.
CONTEXT_CHARS = 60
LEAST_CONTEXTS = 3
GENERALISE_AT, REMOVE_AT = 0.6, 0.9
ROW = ("doc_id", "text_hash")


def find_personal_data(documents: DataFrame, generalise_at: float = GENERALISE_AT,
                       remove_at: float = REMOVE_AT) -> DataFrame:
    """One row per document: doc_id, text_hash and spans (kind, start, end) by start, then kind.

    Spans count characters from 0, the end exclusive. Null text counts as empty and has no spans.
    Equal rows get equal spans, and copies of one text count once in the corpus. A term of any place in a text
    is judged by at least `LEAST_CONTEXTS` texts with different contexts of one value. An empty table gives an
    empty result.
    """
    texts = documents.select("doc_id", full_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = stage_table(
        texts.select(*ROW, "text", form_spans(F.col("text")).alias("spans"))
        .select(*ROW, F.transform("spans", lambda s: s.withField("context", _context(s))).alias("spans")),
        "personal-spans")
    places = (found.select("text_hash", F.explode("spans").alias("span"))
              .select("text_hash", F.concat_ws(":", "span.kind", F.lower("span.value")).alias("value"), "span.context"))
    terms = _term_places(texts, disclosing_terms(texts, places, generalise_at), remove_at)
    base = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end")))
    apart = lambda term: ~F.exists("spans", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))
    added = F.filter(F.coalesce("terms", F.array().cast("array<struct<kind:string,start:int,end:int>>")), apart)
    return found.join(terms, "text_hash", "left").select(*ROW, in_order(F.concat(base, added)).alias("spans"))


def form_spans(text: Column) -> Column:
    """Values in the form of one of the `KINDS`: array of (kind, start, end, value)."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    count = lambda value, least, most: F.length(digits(value)).between(least, most)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    checks = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda value: count(value, 14, 19) & F.call_function("luhn_check", digits(value)),
        "phone": lambda value: count(value, 10, 15),
    }
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    return F.concat(*[_matches(text, F.lit(patterns[kind]), kind, checks[kind]) for kind in KINDS])


def disclosing_terms(texts: DataFrame, places: DataFrame, least_disclosure: float) -> DataFrame:
    """(text_hash, term, disclosure) for terms that tell at least that share of the information of a value in the text.

    With N texts, of which n(t) hold term t and n(v) hold value v, the term discloses
    log(N n(t,v) / (n(t) n(v))) of the log(N / n(v)) bits that identify v: all of them if the term
    stands only in texts with v, none if it stands there as often as anywhere.
    """
    # Texts count, not places, and of texts with one context (such as copies) only one.
    contexts = places.groupBy("value", "context").agg(F.min("text_hash").alias("copy_of"))
    held = stage_table(places.join(contexts, ["value", "context"]).groupBy("value", "text_hash")
                       .agg(F.min("copy_of").alias("copy_of")), "values-by-text")
    values = held.groupBy("value").agg(F.count_distinct("copy_of").alias("of_value")).where(
        F.col("of_value") >= LEAST_CONTEXTS)
    held = stage_table(held.join(values, "value"), "shared-values")
    # Counted by hash: the vocabulary of a large corpus is large, and this keeps the counts narrow.
    corpus = (texts.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
              .groupBy(F.xxhash64("term").alias("term_hash")).agg(F.count(F.lit(1)).alias("of_term"))
              .where(F.col("of_term") >= LEAST_CONTEXTS))
    size = texts.agg(F.count(F.lit(1)).alias("all_texts"))
    needed = F.log2((F.col("all_texts") + 1) / F.col("of_value"))
    disclosure = lambda together: F.log2(F.col("all_texts") * together / (F.col("of_term") * F.col("of_value"))) / needed
    terms = (_texts_of(texts, held.select("text_hash").distinct())
             .select("text_hash", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")))
    # Most terms are too frequent to disclose a value even if they stood in all texts with it.
    together = stage_table(
        terms.withColumn("term_hash", F.xxhash64("term")).join(corpus, "term_hash").join(held, "text_hash")
        .join(F.broadcast(size))  # one row
        .where(disclosure(F.col("of_value")) >= least_disclosure).drop("term_hash"), "terms-with-values")
    counts = together.groupBy("value", "term").agg(F.count_distinct("copy_of").alias("together")).where(
        F.col("together") >= LEAST_CONTEXTS)
    return (together.join(counts, ["value", "term"])
            .withColumn("disclosure", F.least(F.lit(1.0), disclosure(F.col("together"))))
            .where(F.col("disclosure") >= least_disclosure)
            .groupBy("text_hash", "term").agg(F.max("disclosure").alias("disclosure")))


def masked_text(text: Column, spans: Column) -> Column:
    """The text with its spans masked by kind; `revealing` terms are left out altogether.

    Of spans that overlap, the one that starts first names the mask, and all of them are covered.
    """
    def add(state: Column, span: Column) -> Column:
        mask = F.when(span["kind"] == REMOVED, "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        between = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        new = F.when(span["start"] >= state["end"], F.array(between, mask)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.concat(state["parts"], new).alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, add, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["end"] + 1, F.length(text))))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with doc_id and text, personal data and disclosing terms masked; null text reads as empty."""
    texts = documents.select("doc_id", full_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = find_personal_data(documents).dropDuplicates(list(ROW))
    return join_rows(texts, spans, ROW).select(
        "doc_id", masked_text(F.col("text"), F.col("spans")).alias("text"))


def in_order(spans: Column) -> Column:
    """Spans sorted by start, then by kind in the order of `KINDS`, added terms last."""
    rank = lambda kind: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, KINDS)), kind), F.lit(0)),
                                   F.lit(len(KINDS) + 1))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                               s["end"].alias("end")))


def _matches(text: Column, pattern: Column, kind: str, check) -> Column:
    """Spans of the pattern's matches that pass the check; a match's place follows from what stands before it."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0))
                         .alias("value"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matched = F.filter(parts, lambda part: part["value"].isNotNull())
    spans = F.aggregate(matched, F.struct(F.lit(0).alias("end"), nothing.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), F.filter(spans, lambda s: check(s["value"]))).otherwise(nothing)


def _context(span: Column) -> Column:
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    return F.lower(F.concat_ws(" ", F.substring("text", first + 1, span["start"] - first),
                               F.substring("text", span["end"] + 1, F.lit(CONTEXT_CHARS))))


def _lowered(text: Column) -> Column:
    """Lower case with every character in its place: only the dotted capital I would become two."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("i")))


def _terms(text: Column) -> Column:
    return F.filter(F.split(_lowered(text), r"\P{L}+"), lambda term: term != "")


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the rows in `wanted`, each once; all others are left out before the join."""
    return (rows_that_may_join(texts.select("text_hash", "text"), wanted, "text_hash").join(wanted, "text_hash")
            .dropDuplicates(["text_hash"]))


def _term_places(texts: DataFrame, terms: DataFrame, remove_at: float) -> DataFrame:
    """(text_hash, terms) with all places of each text's disclosing terms."""
    by_text = stage_table(terms.groupBy("text_hash").agg(
        F.array_join(F.collect_list("term"), "|").alias("any_term"),
        F.collect_list(F.when(F.col("disclosure") >= remove_at, F.col("term"))).alias("removed")), "disclosing-terms")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.col("any_term"), F.lit(r")(?!\p{L})"))
    places = _matches(_lowered(F.col("text")), pattern, "", lambda value: F.lit(True))
    kind = lambda term: F.when(F.array_contains("removed", term), REMOVED).otherwise(GENERALISED)
    span = lambda place: F.struct(kind(place["value"]).alias("kind"), place["start"].alias("start"),
                                  place["end"].alias("end"))
    return _texts_of(texts, by_text).select("text_hash", F.transform(places, span).alias("terms"))
