"""The merged block history and the reports on it, on hand-worked and brute-forced rows. All values are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from blockflow.operators import history as H
from blockflow.schemas import RAW_COLUMNS

TAIL = "3 (33.33%) 210 Some Builder 25,000,000 (83.33%) 30,000,000 15.5 Gwei 0.02 ETH 0.5 (80%)"


def raw_row(number, page, row, **fields):
    values = dict.fromkeys(RAW_COLUMNS, "") | {
        "block_number_raw": str(number), "source_page": str(page), "source_row": str(row), "blobs_raw": "3 (33.33%)",
        "txn_count_raw": "100", "fee_recipient_raw": "Column Builder", "gas_used_raw": "1,000 (50%)",
        "gas_limit_raw": "2,000", "base_fee_raw": "1 Gwei", "reward_raw": "0.1 ETH", "burnt_fees_raw": "0.2"}
    return tuple((values | fields)[name] for name in RAW_COLUMNS)


def page(*rows):
    return "<table><tr><th>Block</th><th>Gas Used</th></tr>" + "".join(rows) + "</table>"


def page_row(number, *cells):
    return f"<tr><td><a href='/block/{number}'>{number}</a>" + "".join(f"<td>{cell}" for cell in cells) + "</tr>"


def test_each_block_comes_from_its_best_row(spark):
    shifted = {"blobs_raw": "8 secs ago", "txn_count_raw": "3 (33.33%)", "fee_recipient_raw": "100"}
    raw = spark.createDataFrame([
        raw_row(7000001, 2, 1, txn_count_raw="5"), raw_row(7000001, 1, 9, txn_count_raw="6"),  # the lower page counts
        raw_row(7000002, 1, 2, raw_row_text=f"7000002 8 secs ago {TAIL}", **shifted),  # repaired from its text
        raw_row(7000003, 1, 3, raw_row_text="7000003 8 secs ago", **shifted),  # can't be repaired
        raw_row(7000004, 1, 4, base_fee_raw="n/a"),  # incomplete, so the page's row counts
    ], ", ".join(f"{name} string" for name in RAW_COLUMNS))
    metrics = ["7", "Page Builder", "10 (50%)", "20", "2 Gwei", "0.3 ETH", "0.4 (1%)"]
    pages = [(2, page(page_row(7000003, "3 (33%)", "9", *metrics[1:]), page_row(7000005, *metrics[:6]))),
             (1, page(page_row(7000003, "3 (33%)", *metrics), page_row(7000004, *metrics), page_row(7000001, *metrics))),
             (0, "Access Denied" + page(page_row(7000009, *metrics)))]
    pages = spark.createDataFrame(pages, "page_id long, html string")
    repaired, set_aside = H.split_shifted(raw)
    assert [row["block_number_raw"] for row in set_aside.collect()] == ["7000003"]
    merged = H.merge_history({"raw_blocks": repaired, "block_pages": H.page_rows(pages, "page_id")})
    rows = {row["block_number"]: tuple(row)[1:] for row in merged.collect()}
    of_page = (7, "Page Builder", 10, 20, 2.0, 0.3, 0.4, "block_pages")
    assert rows == {
        7000001: (6, "Column Builder", 1000, 2000, 1.0, 0.1, 0.2, "raw_blocks"),
        7000002: (210, "Some Builder", 25_000_000, 30_000_000, 15.5, 0.02, 0.5, "raw_blocks"),
        7000003: of_page, 7000004: of_page}


def test_only_what_the_history_holds_is_parsed(spark):
    raw = spark.createDataFrame([raw_row(7000001, 1, 1)], ", ".join(f"{name} string" for name in RAW_COLUMNS))
    plan = H.merge_history({"raw_blocks": raw.repartition(2)})._jdf.queryExecution().optimizedPlan().toString()
    assert "gas_used_raw" in plan and "regexp_replace(coalesce(slot_raw" not in plan


@pytest.mark.parametrize("chunk_rows", [3, 100_000])
def test_backfill_plan(spark, chunk_rows):
    made = random.Random(2)
    known = sorted(made.sample(range(5000), 3000) + list(range(5000, 5900)) + list(range(7000, 9000)))
    newest = max(known)
    missing = sorted(set(range(min(known), newest)) - set(known))
    pages = sorted({(newest - block) // 100 + 1 for block in missing})
    expected = []
    for number in pages:
        if not expected or number > expected[-1][1] + 1:
            expected.append([number, number])
        expected[-1][1] = number
    held = [[b for b in missing if first <= (newest - b) // 100 + 1 <= last] for first, last in expected]
    plan = H.backfill_page_plan(spark.createDataFrame([(b,) for b in known], "block_number long"), chunk_rows)
    assert sorted(map(tuple, plan.collect())) == [
        (first, last, len(blocks), blocks[0], blocks[-1]) for (first, last), blocks in zip(expected, held)]

    example = spark.createDataFrame([(b,) for b in [1000, *range(701, 900)]], "block_number long")
    assert [tuple(row) for row in H.backfill_page_plan(example, chunk_rows).collect()] == [(1, 2, 100, 900, 999)]
    far = spark.createDataFrame([(1,), (3_000_000_000,)], "block_number long")
    assert H.backfill_page_plan(far, chunk_rows).collect()[0]["missing_blocks"] == 2_999_999_998
    assert H.backfill_page_plan(spark.createDataFrame([(5,), (6,)], "block_number long")).count() == 0


@pytest.mark.parametrize("chunk_rows", [5, 100_000])
def test_congestion_periods_cross_chunks(spark, chunk_rows):
    made, rows, number = random.Random(4), [], 100
    for level, length in [(0.9, 40), (0.9, 30), (0.5, 3), (0.3, 25), (None, 2), (0.75, 1), (0.4, 1), (0.8, 60)]:
        number += made.choice([0, 0, 1])  # sometimes a block is missing
        for _ in range(length):
            rows.append((number, 12 * number, made.choice([None, made.random()]), float(made.randint(1, 9)), level))
            number += 1
    periods = []
    for row in rows:
        state = "none" if row[4] is None else "high" if row[4] >= 0.75 else "low" if row[4] <= 0.4 else "none"
        if not periods or periods[-1][0] != state or periods[-1][1][-1][0] != row[0] - 1:
            periods.append((state, []))
        periods[-1][1].append(row)
    expected = []
    for state, held in periods:
        ratios, fees = [r[2] for r in held if r[2] is not None], [r[3] for r in held]
        if state != "none":
            expected.append((state, held[0][0], held[-1][0], len(held), held[-1][1] - held[0][1],
                             pytest.approx(sum(ratios) / len(ratios)) if ratios else None,
                             pytest.approx(sum(fees) / len(fees)), min(fees), max(fees)))
    table = spark.createDataFrame(rows, "block_number long, block_timestamp_unix long, congestion_ratio double, "
                                        "base_fee_gwei double, rolling_avg_congestion_20 double")
    found = sorted(map(tuple, H.congestion_periods(table, chunk_rows).collect()), key=lambda r: r[1])
    assert found == expected


def test_savings_and_track_record(spark):
    history = spark.createDataFrame(
        [(100, 90, 100, 10.0), (105, 50, 100, 8.0), (110, 90, 100, 0.0), (115, 90, 0, 5.0)],
        "block_number long, gas_used long, gas_limit long, base_fee_gwei double")
    savings = {(r[0], r[1]): (r["blocks"], r["cheaper_share"], r["median_saving"])
               for r in H.waiting_savings(history).collect()}
    assert savings == {("high", 5): (2, 0.5, pytest.approx(0.2)), ("medium", 5): (1, 1.0, 1.0)}

    at = dt.datetime(2026, 4, 16, 12, tzinfo=dt.timezone.utc)
    requests = [(1, at, " Forest", 104, 40.0, "higher"), (2, at, "forest", 104, 60.0, "higher"),
                (3, at, "forest", 104, 60.0, "same"), (4, at, "forest", 105, 60.0, "lower"), (5, at, "other", None, 1.0, "lower")]
    record = H.prediction_track_record(spark.createDataFrame(
        requests, "request_id long, requested_at timestamp, model string, block_number long, gas_used double, "
                  "predicted_direction string"), history)
    assert sorted(map(tuple, record.collect())) == [
        ("forest", dt.date(2026, 4, 16), 4, 1, 1, 1, 1, 0.5, 0.5), ("other", dt.date(2026, 4, 16), 1, 1, 0, 0, 0, None, None)]
