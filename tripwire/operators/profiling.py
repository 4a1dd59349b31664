"""Investigation: from a cluster of minutes down to the raw events behind it.

The minute model groups whole-game minutes; an analyst picks a cluster
(the high-volume one), fetches every raw event of its minutes with a semi
join, and summarises who and what drives it. All summaries stay in Spark;
nothing but bin edges and final figures reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import minute_of, within_span
from tripwire.operators.clustering import assign
from tripwire.operators.features import minute_rollup
from tripwire.operators.quantiles import exact_quantiles
from tripwire.session import lineage_cut
from tripwire.sources.models import KMeansModel

SKETCH_ACCURACY = 10_000


def minute_predictions(events: DataFrame, model: KMeansModel) -> DataFrame:
    """Every whole-game minute with its totals and nearest cluster of ``model``."""
    minutes = minute_rollup(events, key="event_minute", with_price=False)
    return assign(minutes, model).select("event_minute", "total_quantity", "unique_players", "centroid_id")


def cluster_members(predictions: DataFrame, centroid_id: int = 3) -> DataFrame:
    """The minutes assigned to one cluster."""
    return predictions.where(F.col("centroid_id") == F.lit(centroid_id))


def cluster_events(events: DataFrame, members: DataFrame, bounded: bool = False) -> DataFrame:
    """Every raw event whose minute is a member minute, columns unchanged.

    A left semi join on the minute replaces pasting minutes into SQL text;
    the member side is small and AQE broadcasts it from its measured size.
    With ``bounded`` (for members read from a stored table, where one more
    small read is cheap), the events are first cut to the span of member
    minutes, a range that reaches the Parquet scan.
    """
    minutes = members.where(F.col("event_minute").isNotNull()).select("event_minute")
    if bounded:
        events = within_span(events, minutes, F.col("event_minute"))
    return events.join(
        minutes, minute_of("event_timestamp") == F.col("event_minute"), "left_semi"
    )


def value_counts(df: DataFrame, cols: Sequence[str] = ("player_id", "item_id", "event_type")) -> DataFrame:
    """Frequency of each non-NULL value per column, in one pass over ``df``."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], list(cols), "column_name", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy("column_name", F.desc("frequency"), "value")
    )


def describe(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max.

    The values are stored first, as the quartiles take several passes.
    """
    df = lineage_cut(df.select(col))
    base = df.agg(
        F.count(col).alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).cast("double").alias("min"),
        F.max(col).cast("double").alias("max"),
    )
    quartiles = exact_quantiles(df, col, [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    q = quartiles.first() if base.first()["count"] else None
    return base.select(
        "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.lit(q["p25"] if q else None).cast("double").alias("p25"),
        F.lit(q["p50"] if q else None).cast("double").alias("p50"),
        F.lit(q["p75"] if q else None).cast("double").alias("p75"),
        "max",
    )


def approx_describe(df: DataFrame, col: str = "quantity", accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """As :func:`describe` without the spread, quartiles from a bounded sketch."""
    qs = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return df.agg(
        F.count(col).alias("count"),
        F.avg(col).alias("mean"),
        F.min(col).alias("min"),
        qs.alias("_q"),
        F.max(col).alias("max"),
    ).select(
        "count", "mean", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def player_item_totals(events: DataFrame) -> DataFrame:
    """Quantity moved (0 when all NULL) and timed event count per player and item."""
    return (
        events.where(F.col("player_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("player_id", "item_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
            F.count("event_timestamp").alias("event_count"),
        )
    )


def top_player_items(totals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` player-item pairs that moved the most quantity."""
    return totals.orderBy(F.desc("total_quantity"), "player_id", "item_id").limit(n)


MEASURES = ("total_quantity", "unique_players")


def cluster_characteristics(predictions: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mean, exact median, min and max of each measure per non-empty cluster.

    The predictions are stored first, as the medians take several passes.
    """
    predictions = lineage_cut(predictions.select("centroid_id", *measures))
    basic = predictions.groupBy("centroid_id").agg(*[
        agg
        for m in measures
        for agg in (F.avg(m).alias(f"{m}_mean"), F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max"))
    ])
    out = basic
    for m in measures:
        med = exact_quantiles(predictions, m, [0.5], by=["centroid_id"], names=[f"{m}_median"])
        out = out.join(med, "centroid_id", "left")
    cols = ["centroid_id"]
    for m in measures:
        cols += [f"{m}_mean", f"{m}_median", f"{m}_min", f"{m}_max"]
    return out.select(*cols)


def cluster_means(predictions: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mean of each measure per non-empty cluster (the bar-chart figures)."""
    return predictions.groupBy("centroid_id").agg(*[F.avg(m).alias(f"{m}_mean") for m in measures])


def approx_cluster_medians(predictions: DataFrame, measures: Sequence[str] = MEASURES,
                           accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per-cluster medians from a bounded-memory sketch (rank error ``1/accuracy``)."""
    return predictions.groupBy("centroid_id").agg(*[
        F.percentile_approx(m, 0.5, accuracy).alias(f"{m}_median") for m in measures
    ])


def _edges(row, name, bins):
    lo, hi = row[f"lo_{name}"], row[f"hi_{name}"]
    if lo is None:
        return None
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / bins


def bin_of(col: str, lo: float, width: float, bins: int) -> F.Column:
    """Equal-width bin of ``col``: ``[lo + i*w, lo + (i+1)*w)``, the last bin closed.

    The first guess ``floor((x - lo) / w)`` is corrected against the exact
    edges ``lo + i*w``, so a value on an edge lands in the bin that edge opens.
    """
    x = F.col(col).cast("double")
    guess = F.floor((x - F.lit(lo)) / F.lit(width))
    start = F.lit(lo) + guess * F.lit(width)
    end = F.lit(lo) + (guess + 1) * F.lit(width)
    fixed = F.when(x < start, guess - 1).when(x >= end, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int")


def histogram(values: DataFrame, col: str = "total_quantity", bins: int = 50) -> DataFrame:
    """Equal-width bin counts from min to max, empty bins kept; no rows without values."""
    spark = values.sparkSession
    kept = values.where(F.col(col).isNotNull())
    row = kept.agg(F.min(col).alias(f"lo_{col}"), F.max(col).alias(f"hi_{col}")).first()
    edges = _edges(row, col, bins)
    if edges is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, count bigint")
    lo, width = edges
    counts = kept.groupBy(bin_of(col, lo, width, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_grid(predictions: DataFrame, x: str = "total_quantity", y: str = "unique_players",
                 by: str = "centroid_id", bins: int = 50) -> DataFrame:
    """Two-dimensional bin counts of ``x`` against ``y``, split by ``by``.

    Both axes are binned as in :func:`histogram` over all rows with an ``x``;
    summed over ``by`` the counts give the plain scatter.
    """
    kept = predictions.where(F.col(x).isNotNull())
    row = kept.agg(
        F.min(x).alias(f"lo_{x}"), F.max(x).alias(f"hi_{x}"),
        F.min(y).alias(f"lo_{y}"), F.max(y).alias(f"hi_{y}"),
    ).first()
    ex, ey = _edges(row, x, bins), _edges(row, y, bins)
    if ex is None or ey is None:
        return predictions.sparkSession.createDataFrame(
            [], f"{by} bigint, x_bin int, y_bin int, count bigint")
    return kept.groupBy(
        F.col(by), bin_of(x, *ex, bins).alias("x_bin"), bin_of(y, *ey, bins).alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("count"))
