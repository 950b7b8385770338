"""Bars, history, backtests, audits and post reactions against plain versions (all messages are made up)."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, quote_body, ts
from tickweave.operators import history, quotes
from tickweave.operators.round_trips import profitable_round_trips
from tickweave.schemas import LQX_INSTRUMENTS

START = ts("2026-03-02 09:00:00")
PAIRS = ["EURUSD.LQX", "EURUSD.LQX", "EURUSD.LQX", "USDJPY.LQX"]  # one pair is hot


@pytest.fixture(scope="module")
def market():
    """Ticks ``(Instrument, AskTime, Bid, Ask)`` over some hours, several to a second, and not in order."""
    chance = random.Random(3)
    return [(chance.choice(PAIRS), START + dt.timedelta(seconds=chance.randrange(600) * 20),
             Decimal(chance.randrange(90, 110)) / 100, Decimal(chance.randrange(100, 120)) / 100) for _ in range(900)]


def messages(spark, market):
    text = lambda when: when.strftime("%Y-%m-%d %H:%M:%S")
    return envelopes(spark, [quote_body(name, text(when), str(ask), Bid=str(bid)) for name, when, bid, ask in market])


def test_bars_equal_a_plain_grouping(spark, market):
    ticks = quotes.valid_ticks(messages(spark, market), keep=history.ARRIVAL)
    found = {(row.Instrument, row.bar_minutes, row.start): row[3:] for row in
             history.price_bars(ticks, [1, 15, 1440]).withColumn("start", F.unix_seconds("start")).collect()}
    bars = defaultdict(list)
    for place, (name, when, _, ask) in enumerate(market):
        for length in (1, 15, 1440):
            bars[name, length, int(when.timestamp()) // (60 * length) * 60 * length].append((when, place, ask))
    assert found == {key: (min(bar)[2], max(ask for *_, ask in bar), min(ask for *_, ask in bar), max(bar)[2], len(bar))
                     for key, bar in bars.items()}
    totals = Counter()
    for (_, length, _), bar in found.items():
        totals[length] += bar[-1]
    assert set(totals.values()) == {len(market)}


def test_round_trips_equal_trying_every_order_of_currencies(spark):
    chance = random.Random(8)
    names = ["EURUSD.LQX", "USDJPY.LQX", "EURJPY.LQX", "GBPUSD.LQX", "EURGBP.LQX"]
    level = dict(zip(names, (1.1, 150, 165, 1.3, 0.85)))
    market = []
    for k in range(400):
        name = chance.choice(names)
        bid = round(level[name] * chance.uniform(0.98, 1.02), 4)
        # Times repeat, so arrival decides; some quotes lack a usable bid.
        market.append((name, START + dt.timedelta(seconds=15 * chance.randrange(160)),
                       bid if k % 20 else chance.choice([0, "n/a"]), round(bid * 1.0001, 4)))
    last = {}
    for k, (name, when, bid, ask) in enumerate(market):
        if bid not in (0, "n/a"):
            key = when.replace(second=0), name[:6]
            last[key] = max(last.get(key, (when, -1)), (when, k, float(str(bid)), float(str(ask))))
    expected = {}
    for minute in {minute for minute, _ in last}:
        for trip in permutations(["EUR", "GBP", "JPY", "USD"], 3):
            amount = 1.0
            for a, b in zip(trip, (*trip[1:], trip[0])):
                there, back = last.get((minute, a + b)), last.get((minute, b + a))
                amount *= there[2] if there else 1 / back[3] if back else 0
            if trip[0] == min(trip) and amount > 1:
                expected[minute.timestamp(), *trip] = pytest.approx(amount)
    table = messages(spark, market)
    ticks = quotes.valid_ticks(table.union(table), keep=history.ARRIVAL, text_fields=["Bid"])
    rows = profitable_round_trips(ticks, LQX_INSTRUMENTS).withColumn("minute", F.unix_seconds("minute")).collect()
    assert {tuple(row[:4]): row.end_amount for row in rows} == expected and len(rows) == len(expected) > 0


def post(text, at="2026-03-02T09:30:00.000Z", users=(), rules=(), **data):
    return json.dumps({"data": {"text": text, "created_at": at, **data}, "includes": {"users": list(users)},
                       "matching_rules": list(rules)})
