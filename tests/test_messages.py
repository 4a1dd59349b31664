"""Queue message validation on hand-made payloads (all made up for the test)."""

from datetime import datetime

from tripwire.sources import messages as msg
from tripwire.sources.tables import EVENT_MESSAGES_SCHEMA

GOOD = '{"event_id":1,"event_timestamp":"2026-03-16T10:00:01.5Z","player_id":"p","item_id":2,"location_id":3,"event_type":"loot","quantity":4}'


def _frame(spark, payloads):
    t = datetime(2026, 3, 16, 10, 0, 5)
    rows = [(str(100 + i), t, 1, (None, "2", None), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, EVENT_MESSAGES_SCHEMA)


def test_validity_rules(spark):
    payloads = [
        GOOD,
        GOOD.replace('"quantity":4', '"quantity":"4"'),
        GOOD.replace('"quantity":4', '"quantity":-1'),
        GOOD.replace('"event_timestamp":"2026-03-16T10:00:01.5Z"', '"event_timestamp":1773655201000'),
        GOOD.replace('Z"', '"'),
        GOOD.replace('"player_id":"p",', ''),
        GOOD.replace('"player_id":"p"', '"player_id":" P "'),
        GOOD[:40],
        "",
        GOOD.replace('"quantity":4', '"quantity":4,"price_per_item":null,"extra":"ünïcode"'),
        GOOD.replace('"quantity":4', '"quantity":4,"price_per_item":"1.0"'),
        GOOD.replace('"item_id":2', '"item_id":2.5'),
    ]
    rows = msg.parse_messages(_frame(spark, payloads)).orderBy("message_id").collect()
    valid = [r.reason is None for r in rows]
    assert valid == [True, False, False, True, False, False, True, False, False, True, False, False]
    assert rows[6].player_id == " P "
    assert rows[3].event_timestamp == datetime(2026, 3, 16, 10, 0, 1)
    assert all(r.reason for r in rows if r.reason is not None)


def test_first_copy_wins(spark):
    t1, t2 = datetime(2026, 3, 16, 10, 0, 5), datetime(2026, 3, 16, 11, 0, 5)
    rows = [("9", t2, 2, (None, "2", None), GOOD), ("10", t1, 1, (None, "2", None), GOOD),
            ("11", t1, 1, (None, "2", None), GOOD)]
    parsed = msg.parse_messages(spark.createDataFrame(rows, EVENT_MESSAGES_SCHEMA))
    firsts = msg.first_copies(parsed).collect()
    assert len(firsts) == 1 and firsts[0].message_id == "10"


def test_times_out_of_range_are_quarantined(spark):
    """Nanoseconds instead of milliseconds (a value made up for the test) must not stop the job."""
    bad = GOOD.replace('"2026-03-16T10:00:01.5Z"', "1773655201000000000")
    rows = msg.parse_messages(_frame(spark, [bad, GOOD])).orderBy("message_id").collect()
    assert [r.reason for r in rows] == ["event_timestamp is missing or unparsable", None]


def test_payloads_are_parsed_once(spark, tables):
    """Also when only messages with some reason are asked for."""
    invalid = msg.quarantined(msg.parse_messages(spark.read.parquet(f"{tables}/event_messages.parquet")))
    plan = invalid._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
    assert plan.count("parsejson") == 1


def test_fields_are_taken_from_payloads_once(spark):
    """Not again for each check and each value."""
    plan = msg.parse_messages(_frame(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(_v") == 1 and "variant_get(_v" not in plan.replace("try_variant_get(_v", "")


def test_messages_of_one_file_are_parsed_by_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = msg.parse_messages(_frame(spark, [GOOD] * 400).coalesce(1)).rdd.glom().map(len).collect()
    assert len(sizes) > cores and max(sizes) <= 400 / cores


def test_only_events_without_an_earlier_copy_are_unseen(spark):
    early, late = datetime(2026, 3, 16, 10), datetime(2026, 3, 16, 11)
    schema = "event_id bigint, publish_time timestamp, message_id string"
    landed = spark.createDataFrame([(1, late, "9"), (1, early, "10"), (2, late, "9"), (3, early, "9"), (4, late, "10")], schema)
    incoming = spark.createDataFrame([(1, late, "8"), (2, early, "9"), (3, early, "9"), (4, late, "9"), (5, late, "9")], schema)
    unseen = msg.unseen_or_earlier(landed, incoming)
    assert unseen.columns == incoming.columns and sorted(r.event_id for r in unseen.collect()) == [2, 4, 5]
    assert "Aggregate" not in unseen._jdf.queryExecution().optimizedPlan().toString()
