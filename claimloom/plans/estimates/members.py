"""Approximate distinct member counts per provider using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
)

from claimloom.functions.dates import month_of
from claimloom.sources.stores import Location, open_store, open_target

# 2**14 registers give a standard error below 1%. Low-cardinality sketches are far smaller and nearly exact.
SKETCH_BITS = 14


def monthly_sketches(encounters: DataFrame) -> DataFrame:
    """Count `encounters` and build an HLL `sketch` of member IDs per provider and month."""
    return (
        encounters.dropna(subset=["provider", "member_id", "started_on"])
        .groupBy("provider", month_of("started_on").alias("month"))
        .agg(
            count("*").alias("encounters"),
            hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_members_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up each provider's encounters and estimated distinct members by month ('2024-03'), year ('2024') and 'all'."""
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit("all"))
    encounter_count = F.sum("encounters")
    member_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("provider", "period")
        .agg(
            encounter_count.alias("encounters"),
            least(member_estimate, encounter_count).alias("members"),
        )
    )


def approx_members_per_provider(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Overwrite the monthly `member_sketches` table and use it to estimate distinct members per provider and period."""
    sketches = monthly_sketches(open_store(spark, source).read("encounters"))
    return estimate_members_by_period(
        open_target(spark, target, source).replace("member_sketches", sketches)
    )
