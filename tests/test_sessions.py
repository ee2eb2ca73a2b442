"""Card sessions against a plain walk through each card's authorizations."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from tallybook import jobs
from tallybook.plans.sessions import card_sessions

SCHEMA = "card_id_hash string, authorization_at_utc timestamp_ntz, card_transaction_status string, fraud_indicator string, merchant_country_code string"
GAP = dt.timedelta(minutes=30)


def plain_sessions(rows):
    known = sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[:2])
    for card, uses in groupby(known, key=lambda r: r[0]):
        run = []
        for use in uses:
            if run and use[1] - run[-1][1] > GAP:
                yield summary(card, run)
                run = []
            run.append(use)
        yield summary(card, run)


def summary(card, run):
    return (card, run[0][1], run[-1][1], len(run), sum(r[2] == "DECLINED" for r in run), sum(r[3] == "Y" for r in run),
            tuple(sorted({r[4] for r in run if r[4] is not None})))


def test_sessions_end_after_a_long_gap(spark):
    start, draw = dt.datetime(2026, 4, 4, 15), random.Random(3)
    edge = [("edge", start + m, "CLEARED", "N", "AU") for m in (dt.timedelta(0), GAP, 2 * GAP, 3 * GAP + dt.timedelta(microseconds=1))]
    many = [(draw.choice(["busy", "busy", "b", None]), draw.choice([None, *[start + dt.timedelta(minutes=draw.randrange(4000))] * 9]),
             draw.choice(["DECLINED", "CLEARED", None]), draw.choice(["Y", "N", None]), draw.choice(["AU", "NZ", None])) for _ in range(400)]
    rows = [*edge, *many, many[0], ("old", dt.datetime(1969, 12, 31, 23, 50), None, None, None), ("old", dt.datetime(1970, 1, 1, 0, 10), None, None, None)]
    found = card_sessions(spark.createDataFrame(rows, SCHEMA))
    assert sorted((*r[:6], tuple(r[6])) for r in found.collect()) == sorted(plain_sessions(rows))
    assert [r[3] for r in plain_sessions(edge)] == [3, 1]
    assert card_sessions(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_dated_use_lies_in_one_session(spark, feeds_dirs, name):
    uses = jobs.models(spark, feeds_dirs[name]).current_cards.where("card_id_hash IS NOT NULL AND authorization_at_utc IS NOT NULL").count()
    assert sum(r.authorizations for r in jobs.card_sessions(spark, feeds_dirs[name]).collect()) == uses
