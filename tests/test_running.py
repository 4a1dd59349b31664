"""Running totals in parts against a plain loop."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tripwire.operators import groups
from tripwire.operators.groups import group_medians, with_group
from tripwire.operators.running import largest_before, running_sum


def test_running_totals_match_a_loop(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, *range(-5, 50)])) for i in range(500)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "at long, v long").repartition(7)
    sums = {r["at"]: r.total for r in running_sum(frame, [F.desc("at")], F.col("v"), "total").collect()}
    largest = {r["at"]: r.top for r in largest_before(frame, F.floor(F.col("at") / 3), F.col("v"), "top").collect()}
    for i, _ in rows:
        assert sums[i] == sum(v or 0 for at, v in rows if at >= i)
        assert largest[i] == max((v for at, v in rows if at // 3 < i // 3 and v is not None), default=None)
    assert running_sum(frame.where("false"), [F.col("at")], F.col("v"), "total").count() == 0


@pytest.mark.parametrize("small", [0, 50, 1000])
def test_medians_and_group_joins_match_a_loop(spark, monkeypatch, small):
    monkeypatch.setattr(groups, "SMALL_ROWS", small)
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, 1, 1, 1, 2, 3]), rng.choice([None, *range(9), 0.5])) for _ in range(400)]
    frame = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in [*rows, (4, None)]], "k long, v double").repartition(5)
    got = {r.k: r.m for r in group_medians(frame, "v", "k", "m").collect()}
    values = {}
    for k, v in rows:
        if k is not None and v is not None:
            values.setdefault(k, []).append(v)
    assert got == {k: statistics.median(v) for k, v in values.items()}
    tops = frame.where("k < 4").groupBy("k").agg(F.count("*").alias("n"), F.max("v").alias("top"))
    joined = with_group(frame, tops, "k").collect()
    assert len(joined) == 401
    assert all(r.top == max(values[r.k]) if r.k in values else r.top is None for r in joined)
