"""The game's activity in windows of several lengths."""

from tests.helpers import assert_same_rows, events_frame
from tripwire.operators import market


def test_longer_logs_are_dealt_to_more_tasks(spark, monkeypatch, capsys):
    rows = [(i, f"2026-03-16 {i % 24:02d}:{i % 7:02d}:01", f"p{i % 13}" if i % 10 else None, 1, 2, "market_buy", i, i / 4) for i in range(400)]
    events = events_frame(spark, rows)
    whole = market.activity_report(events).toPandas()
    monkeypatch.setattr(market, "TASK_ROWS", 5)
    report = market.activity_report(events)
    report.explain()
    plan = capsys.readouterr().out
    assert ", 80), REPARTITION_BY_NUM" in plan and ", 240), REPARTITION_BY_NUM" in plan
    assert_same_rows(report.toPandas(), whole)
    assert whole.groupby("grain")["actions"].sum().tolist() == [400] * 3
