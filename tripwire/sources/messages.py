"""Parse and validate raw queue messages into events, JVM-side.

Payloads are parsed once into a VARIANT, which keeps each JSON value's
token type, so the checks can tell the integer 12 from the string "12", a
JSON null from an absent field, and a cut-off payload (unparsable, NULL)
from an object. No Python runs per row.

A message is valid when its payload is a JSON object whose ``event_id``,
``item_id`` and ``location_id`` are integers; ``event_timestamp`` is an
ISO-8601 string with a zone (``Z`` or an offset) or integer epoch
milliseconds; ``player_id`` and ``event_type`` are non-empty strings;
``quantity`` is an integer of 0 or more; ``price_per_item`` is absent, null
or a number. Extra fields are ignored and strings are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Variant type names of JSON numbers (integers, decimals and floats).
NUMBER_TYPES = INTEGER_TYPES + ("DOUBLE", "FLOAT")
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
EVENT_FIELDS = ("event_id", "event_timestamp", "player_id", "item_id", "location_id",
                "event_type", "quantity", "price_per_item")


def _type(field: str) -> Column:
    return F.expr(f"schema_of_variant(_field.{field})")


def _get(field: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(_field.{field}, '$', '{sql_type}')")


#: Messages are dealt to so many tasks for each core, so that none has much left to do when the others are done.
TASKS_PER_CORE = 4
# Epoch milliseconds of the years 1 to 9999; other numbers are not times.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _is_integer(field: str) -> Column:
    return F.coalesce(F.col(f"_typed.type.{field}").isin(*INTEGER_TYPES), F.lit(False))


def _is_text(field: str) -> Column:
    return F.coalesce((F.col(f"_typed.type.{field}") == "STRING") & (F.length(f"_typed.value.{field}") > 0), F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """The message columns plus the typed event fields and ``reason``.

    ``reason`` is NULL for a valid message and otherwise names the first
    failed check.
    """
    # Parsing takes far longer than reading, and a file with a single row group is read by one task, whatever its size.
    dealt = messages.repartition(TASKS_PER_CORE * messages.sparkSession.sparkContext.defaultParallelism)
    # Unfolded from arrays, the parsed payload, its fields and their values are each worked out once per message. As plain
    # columns they would be put into every check below and into later filters on the reason, and be worked out again for each.
    once = lambda value: F.explode(F.array(value))
    objects = dealt.withColumn("_v", once(F.expr("try_parse_json(payload)")))
    # All fields are taken from the object together, which costs little more than finding one of them.
    variants = ", ".join(f"{f}: variant" for f in EVENT_FIELDS)
    fields = objects.withColumn("_field", once(F.expr(f"try_variant_get(_v, '$', 'struct<{variants}>')")))
    millis, ts_text = _get("event_timestamp", "bigint"), _get("event_timestamp", "string")
    timestamp = (
        F.when(_type("event_timestamp").isin(*INTEGER_TYPES), F.timestamp_millis(F.when(millis.between(*MILLIS_RANGE), millis)))
        .when(_type("event_timestamp") == "STRING", F.when(ts_text.rlike(ISO_WITH_ZONE), ts_text.try_cast("timestamp")))
    )
    values = {f: _get(f, "bigint") for f in ("event_id", "item_id", "location_id", "quantity")}
    values |= {f: _get(f, "string") for f in ("player_id", "event_type")}
    values |= {"event_timestamp": timestamp, "price_per_item": _get("price_per_item", "double")}
    typed = fields.withColumn("_typed", once(F.struct(
        F.struct(*[_type(f).alias(f) for f in EVENT_FIELDS if f != "event_timestamp"]).alias("type"),
        F.struct(*[values[f].alias(f) for f in EVENT_FIELDS]).alias("value"))))
    price_type = F.col("_typed.type.price_per_item")
    price_ok = price_type.isNull() | (price_type == "VOID") | price_type.isin(*NUMBER_TYPES) | price_type.startswith("DECIMAL")
    quantity_ok = _is_integer("quantity") & F.coalesce(F.col("_typed.value.quantity") >= 0, F.lit(False))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), F.lit("empty payload"))
        .when(F.col("_v").isNull(), F.lit("payload is not valid JSON"))
        # Only objects have fields, so the others alone need a look at the whole payload.
        .when(~_is_integer("event_id") & ~is_object, F.lit("payload is not a JSON object"))
        .when(~_is_integer("event_id"), F.lit("event_id is not an integer"))
        .when(F.col("_typed.value.event_timestamp").isNull(), F.lit("event_timestamp is missing or unparsable"))
        .when(~_is_text("player_id"), F.lit("player_id is not a non-empty string"))
        .when(~_is_integer("item_id"), F.lit("item_id is not an integer"))
        .when(~_is_integer("location_id"), F.lit("location_id is not an integer"))
        .when(~_is_text("event_type"), F.lit("event_type is not a non-empty string"))
        .when(~quantity_ok, F.lit("quantity is not an integer of 0 or more"))
        .when(~price_ok, F.lit("price_per_item is not a number"))
    )
    return typed.select(*messages.columns, "_typed.value.*", reason.alias("reason"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid messages, kept whole, with the reason they failed."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "delivery_attempt", "payload", "reason")


def copy_order() -> Column:
    """Orders the copies of an event: by publish time, then by message id.

    Message ids are digit strings, compared as numbers (length first).
    """
    return F.struct(F.col("publish_time"), F.length("message_id"), F.col("message_id"))


def first_copies(parsed: DataFrame) -> DataFrame:
    """One valid event per ``event_id``, its first copy."""
    return earliest_copies(parsed.where(F.col("reason").isNull()))


def unseen_or_earlier(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming events of which ``landed`` has no copy, or only later ones.

    Landed copies are compared one by one, not grouped first, as all of them are read for each micro-batch.
    """
    known = landed.select(F.col("event_id").alias("_id"), copy_order().alias("_order")).hint("merge")
    return incoming.join(known, (F.col("event_id") == F.col("_id")) & (F.col("_order") <= copy_order()), "left_anti")


def earliest_copies(events: DataFrame) -> DataFrame:
    """The first copy of each ``event_id``."""
    cols = list(EVENT_FIELDS) + ["publish_time", "message_id"]
    best = events.groupBy("event_id").agg(F.min_by(F.struct(*cols), copy_order()).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in cols])
