"""Balances by level and merchants' reach, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from tallybook import jobs
from tallybook.plans import rollups

DAY = dt.date(2026, 4, 1)


def test_levels_add_up(spark):
    draw = random.Random(8)
    places = {f"A{i}": (draw.choice(["NSW", "VIC", None]), draw.choice(["B1", "B2", None]), draw.choice(["CARDS", "DEPOSITS", None])) for i in range(30)}
    rows = [(a, DAY + dt.timedelta(days=k), draw.choice(["AUD", None]), D(draw.randrange(-50, 90)), D(draw.randrange(90))) for a in [*places, "unknown"] for k in (0, 1)]
    want = defaultdict(lambda: [0, 0, 0, 0])
    for account, day, currency, ledger, available in rows:
        if account in places:
            state, branch, family = places[account]
            for key in (("BRANCH_PRODUCT", state, branch, family), ("BRANCH", state, branch, None), ("STATE", state, None, None), ("PRODUCT", None, None, family), ("TOTAL", None, None, None)):
                sums = want[day, currency, *key]
                for k, more in enumerate((1, ledger, available, min(ledger, 0))):
                    sums[k] += more
    daily = spark.createDataFrame(rows, "account_id string, snapshot_date date, currency_code string, ledger_balance decimal(18,2), available_balance decimal(18,2)")
    dim = spark.createDataFrame([(a, *p) for a, p in places.items()], "account_id string, state_code string, branch_id string, product_family string")
    got = rollups.liquidity_rollup(daily, dim).collect()
    assert len(got) == len(want)
    assert {(r.snapshot_date, r.currency_code, r.level, r.state_code, r.branch_id, r.product_family): [r.account_count, r.ledger_balance, r.available_balance, r.overdrawn_balance] for r in got} == want


def test_reach_counts_a_card_once_in_thirty_days(spark):
    draw = random.Random(9)
    rows = [("busy", f"h{draw.randrange(4000)}", DAY + dt.timedelta(days=draw.randrange(60))) for _ in range(9000)]
    rows += [("small", "h1", DAY), ("small", "h2", DAY), ("small", "h1", DAY + dt.timedelta(days=29)), ("small", "h3", DAY + dt.timedelta(days=30)), (None, "h1", DAY), ("small", None, DAY)]
    uses = spark.createDataFrame(rows, "merchant_name_clean string, card_id_hash string, day date").selectExpr("*", "cast(day AS timestamp_ntz) AS authorization_at")
    got = {(r.merchant_name_clean, r.use_date): r.distinct_cards for r in rollups.rolling_merchant_reach(rollups.daily_card_sketches(uses)).collect()}
    assert [got["small", DAY + dt.timedelta(days=k)] for k in (0, 29, 30)] == [2, 2, 2]
    for (merchant, day), found in got.items():
        exact = len({h for m, h, d in rows if m == merchant and h and day - dt.timedelta(days=29) <= d <= day})
        assert found == pytest.approx(exact, rel=0.06)


def test_stored_sketches_serve_the_job(spark, feeds_dirs):
    assert jobs.rolling_merchant_reach(spark, feeds_dirs["sf0.001"]).where("distinct_cards < 1").isEmpty()
    total = jobs.liquidity_rollup(spark, feeds_dirs["sf0.001"]).groupBy("level").sum("account_count").collect()
    assert len(total) == 5 and len({r[1] for r in total}) == 1
