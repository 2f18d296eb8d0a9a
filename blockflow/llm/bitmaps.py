"""Bitmaps of a fixed size that say which keys may occur in a table.

A task that gets such a bitmap can drop most rows that have no partner before they are shuffled.
Different keys may share a bit, so a join still decides; the more keys there are, the more rows pass,
but the bitmap's size never changes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The packed bitmap of a table with one column of 64-bit keys."""
    # Spark's bitmap functions count positions from 1.
    slots = keys.select((F.pmod(F.col(keys.columns[0]), F.lit(1 << BITS)) + 1).alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bitmap = np.zeros(1 << BITS, dtype=bool)
    for row in parts:
        bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little").astype(bool)
        bitmap[(row["part"] - 1) * len(bits):row["part"] * len(bits)] = bits
    return np.packbits(bitmap)


def rows_that_may_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose 64-bit key may occur in `keys`, by column expressions alone; never without one that does.

    The bitmap goes to every task as a table of at most `2 ** BITS / 64` rows.
    """
    slot = F.pmod(F.col(key), F.lit(1 << BITS))
    group, place = F.shiftright(slot, 6).alias("slot_group"), (slot % 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bitmap = keys.where(F.col(key).isNotNull()).groupBy(group).agg(F.bit_or(bit).alias("slot_bits"))
    return rows.join(F.broadcast(bitmap), (group == F.col("slot_group")) & (F.getbit("slot_bits", place) == 1), "left_semi")


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the bitmap's table; never false for one that is."""
    slots = keys.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bitmap[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7)).astype(np.uint8))) & 1 == 1
