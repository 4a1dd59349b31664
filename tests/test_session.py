"""Lineage cuts keep the rows and drop the plan that produced them."""

from pyspark.sql import functions as F

from tripwire.session import lineage_cut


def test_lineage_cut_keeps_rows_and_drops_source_plan(spark):
    source = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    aggregated = source.groupBy("k").agg(F.sum("v").alias("s"))
    cut = lineage_cut(aggregated)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, aggregated.collect()))
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Range" not in plan
