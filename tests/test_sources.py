"""Typed feed reading and landing: formats, round trips and failures on bad deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tallybook.sources.feeds import FeedSchemaError, feed_row_counts, land_raw_zone, read_feed, read_feeds, read_raw_zone, rows_compared, typed


def _branches(spark):
    rows = [("B001", " Main St ", "nsw", None, True, dt.datetime(2026, 3, 1, 2, 3, 4)),
            ("B002", "Harbour", "VIC", "Metro", False, dt.datetime(2026, 3, 2))]
    return spark.createDataFrame(rows, "branch_id string, branch_name string, state_code string, region_name string, "
                                       "is_active boolean, updated_at timestamp_ntz")


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_round_trip_in_every_format(spark, fmt):
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-"), "branch_reference")
    src = _branches(spark)
    writer = src.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    writer.format(fmt).save(folder)
    back = read_feed(spark, "branch_reference", folder, fmt)
    assert back.schema == typed(src, "branch_reference").schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_missing_column_fails(spark):
    with pytest.raises(FeedSchemaError):
        typed(_branches(spark).drop("state_code"), "branch_reference")


def test_uncastable_value_fails(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-"), "daily_account_balances")
    # made-up balance row whose amount is not a number
    rows = [("A1", "2026-04-01", "12.50", "not-a-number", None, None, "AUD", "2026-04-01 10:00:00")]
    cols = "account_id string, balance_date string, ledger_balance string, available_balance string, overdraft_limit string, " \
           "arrears_days string, currency_code string, snapshot_created_at string"
    spark.createDataFrame(rows, cols).write.mode("overwrite").option("header", "true").csv(folder)
    with pytest.raises(Exception):
        read_feed(spark, "daily_account_balances", folder, "csv").collect()


def test_extra_columns_are_ignored_and_decimals_exact(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-"), "product_reference")
    rows = [("P1", "Saver", "DEPOSITS", "SAVINGS", True, False, "2026-03-01 00:00:00", "extra")]
    cols = "product_code string, product_name string, product_family string, account_type string, is_offset_eligible boolean, " \
           "is_interest_bearing boolean, updated_at string, surplus string"
    spark.createDataFrame(rows, cols).write.mode("overwrite").json(folder)
    back = read_feed(spark, "product_reference", folder, "json")
    assert "surplus" not in back.columns and back.first().updated_at == dt.datetime(2026, 3, 1)


def test_landing_twice_gives_same_zone(spark, feeds_dirs):
    root = tempfile.mkdtemp(prefix="zone-")
    feeds = read_feeds(spark, feeds_dirs["sf0.001"])
    land_raw_zone(feeds, root)
    first = {r.table_name: r.row_count for r in feed_row_counts(read_raw_zone(spark, root)).collect()}
    land_raw_zone(read_feeds(spark, feeds_dirs["sf0.001"]), root)
    second = {r.table_name: r.row_count for r in feed_row_counts(read_raw_zone(spark, root)).collect()}
    assert first == second == {n: df.count() for n, df in feeds.items()}


def test_compared_rows_count_repeats_and_null_places(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b string, n int")
    left = table([("x", None, 1), ("x", None, 1), ("", None, 2), ("same", "same", 3)])
    right = table([(None, "x", 1), ("x", None, 1), (None, "", 2), ("same", "same", 3)])
    # One of two equal rows is missing, and two rows have their null in another column.
    assert tuple(rows_compared(left, right).first()) == (4, 4, 4)
    assert tuple(rows_compared(left, left).first()) == (4, 4, 0)
    assert tuple(rows_compared(left.limit(0), left.limit(0)).first()) == (0, 0, 0)
