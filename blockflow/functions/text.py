"""Column expressions that read explorer text into values.

All of these are built-in Spark expressions (regular expressions, casts and
conditionals), so they stay inside whole-stage code generation and never leave
the JVM. Each takes and returns a `Column`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in a stage table, compared after lower-casing.
MISSING_TOKENS = ["nan", "none", "null", "n/a", "na", "-"]

# A signed decimal number with an optional exponent.
NUMBER_PATTERN = r"[-+]?\d*\.?\d+(?:[eE][-+]?\d+)?"

# Age units as shown by the explorer, with their length in seconds.
AGE_UNIT_SECONDS = [
    ("sec", 1), ("secs", 1), ("second", 1), ("seconds", 1),
    ("min", 60), ("mins", 60), ("minute", 60), ("minutes", 60),
    ("hr", 3600), ("hrs", 3600), ("hour", 3600), ("hours", 3600),
    ("day", 86400), ("days", 86400),
]
AGE_UNITS_ALTERNATION = "|".join(unit for unit, _ in AGE_UNIT_SECONDS)

# Time tokens found in flattened row text.
DATETIME_TOKEN_PATTERN = r"\b20\d{2}-\d{2}-\d{2}\s+\d{1,2}:\d{2}:\d{2}\b"
AGE_TOKEN_PATTERN = r"(?i)\b\d+\s+(?:" + AGE_UNITS_ALTERNATION + r")\s+ago\b"
UNIX_TOKEN_PATTERN = r"\b1[5-9]\d{8,9}\b"

# Python-style datetime shapes accepted for the displayed block time.
NUMERIC_DATETIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
NAMED_MONTH_DATETIME_SHAPE = r"^[A-Za-z]{3}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]$"

# Unix seconds that a calendar date can hold (years 1 to 9999).
MIN_UNIX_SECONDS = -62135596800
MAX_UNIX_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Every run of white space (Unicode spaces and NBSP included) becomes one space; ends trimmed.

    A null becomes the empty string, as a blank cell does.
    """
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"(?U)\s+", " "))


# The helpers below expect text that `collapse_ws` has already produced, held in
# a column of an earlier projection, so that each regular expression runs once
# per value even when its result is used several times.

def is_missing(text: Column | str) -> Column:
    """True when collapsed text is blank or one of the missing tokens, ignoring case."""
    t = _col(text)
    return (t == "") | F.lower(t).isin(MISSING_TOKENS)


def number_token(text: Column | str) -> Column:
    """The first signed decimal number of collapsed text, whatever words stand around it; null if none.

    `0 . 031` is rejoined to `0.031` (a space is needed on both sides of the dot) and
    commas are dropped. Missing tokens hold no digit, so they give null too.
    """
    t = _col(text)
    t = F.when(t.contains(" . "), F.regexp_replace(t, r"(\d+) \. (\d+)", "$1.$2")).otherwise(t)
    t = F.replace(t, F.lit(","), F.lit(""))
    return F.nullif(F.regexp_extract(t, NUMBER_PATTERN, 0), F.lit(""))


def finite(value: Column | str) -> Column:
    """The value when it is a finite double, else null."""
    v = _col(value)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def to_int(value: Column | str) -> Column:
    """A double truncated toward zero to a long; out-of-range values give null."""
    return _col(value).try_cast("bigint")


def whole_number_token(text: Column | str) -> Column:
    """The whole trimmed text with commas removed when it is a plain decimal number, else null.

    Unlike `number_token` nothing is stripped: units, percentages, infinity and NaN
    all give null. This is how later stages read values back from stage tables.
    """
    t = F.regexp_replace(F.trim(_col(text)), ",", "")
    return F.regexp_extract(t, r"^([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)$", 1)


def percent_token(text: Column | str) -> Column:
    """Number inside `(N%)`, else the first bare `N%`, of collapsed text; else null."""
    t = F.replace(_col(text), F.lit(","), F.lit(""))
    in_parens = F.regexp_extract(t, r"\(([-+]?\d*\.?\d+)\s*%\)", 1)
    bare = F.regexp_extract(t, r"([-+]?\d*\.?\d+)\s*%", 1)
    return F.coalesce(F.nullif(in_parens, F.lit("")), F.nullif(bare, F.lit("")))


AGE_PAIR_PATTERN = r"(\d+)\s+(" + AGE_UNITS_ALTERNATION + ")"


def age_pair(text: Column | str) -> Column:
    """The first `<integer> <unit>` pair of collapsed age text, or the empty string."""
    return F.regexp_extract(_col(text), AGE_PAIR_PATTERN, 0)


def age_pair_seconds(pair: Column | str) -> Column:
    """Seconds of an `age_pair` match; null for the empty string."""
    p = _col(pair)
    amount = F.regexp_extract(p, AGE_PAIR_PATTERN, 1)
    unit = F.regexp_extract(p, AGE_PAIR_PATTERN, 2)
    multiplier = (
        F.when(unit.startswith("sec"), 1)
        .when(unit.startswith("min"), 60)
        .when(unit.startswith("h"), 3600)
        .when(unit.startswith("day"), 86400)
    )
    return F.try_multiply(F.nullif(amount, F.lit("")).try_cast("bigint"), multiplier.cast("bigint"))


def display_datetime_text(text: Column | str) -> Column:
    """Collapsed displayed block time with any `UTC` removed."""
    return collapse_ws(F.regexp_replace(_col(text), "UTC", ""))


def parse_display_datetime(text: Column | str) -> Column:
    """`display_datetime_text` read as UTC; null unless it has one of the two accepted forms.

    Accepted forms: `2026-4-16 1:50:23` (one-digit parts allowed) and
    `Apr-16-2026 01:50:23 AM`.
    """
    t, utc = _col(text), F.lit(" +00:00")
    numeric = F.when(t.rlike(NUMERIC_DATETIME_SHAPE), F.try_to_timestamp(F.concat(t, utc), F.lit("yyyy-M-d H:m:s XXX")))
    named = F.when(t.rlike(NAMED_MONTH_DATETIME_SHAPE),
                   F.try_to_timestamp(F.concat(F.upper(t), utc), F.lit("MMM-d-yyyy h:m:s a XXX")))
    return F.coalesce(numeric, named)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Unix seconds to a timestamp, null outside the calendar range."""
    s = _col(seconds)
    return F.when(s.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS), F.timestamp_seconds(s))


def iso_instant(text: Column | str) -> Column:
    """Collapsed ISO 8601 capture time (with offset, or UTC without one) as a timestamp."""
    t = F.regexp_replace(_col(text), "Z$", "+00:00")
    t = F.when(t.rlike(r"\d:\d\d(:\d\d(\.\d+)?)?$") & ~t.rlike(r"[+-]\d\d:\d\d$"), F.concat(t, F.lit("+00:00"))).otherwise(t)
    return F.try_to_timestamp(F.nullif(t, F.lit("")))
