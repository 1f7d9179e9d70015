"""Patient flow between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimloom.functions.money import total
from claimloom.operators.frames import union_by_name
from claimloom.operators.graph import page_rank
from claimloom.operators.ordered import lag, scan
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store


def provider_transitions(encounters: DataFrame) -> DataFrame:
    """Count consecutive visits per `source` and `target` provider as `weight`. First visits have a null `source`."""
    visits = encounters.select(
        "member_id", "started_on", "id", col("provider").alias("target")
    ).dropna()
    transitions = scan(
        visits, ["member_id"], ["started_on", "id"], source=lag("target")
    )
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


def provider_pagerank(encounters: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each provider's inbound and outbound transition counts and its PageRank in the transition graph."""
    transitions = materialize(provider_transitions(encounters))
    edges = transitions.filter(col("source") != col("target"))
    scores = page_rank(
        transitions.select(col("target").alias("node")).distinct(), edges, damping
    )
    metric_dfs = [
        scores.toDF("provider", "score"),
        edges.select("target", "weight").toDF("provider", "moves_in"),
        edges.select("source", "weight").toDF("provider", "moves_out"),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("provider")
        .agg(
            total("moves_in").alias("moves_in"),
            total("moves_out").alias("moves_out"),
            F.max("score").alias("score"),
        )
    )


def provider_patient_flow_rank(
    spark: SparkSession, source: Location, *, damping: float = 0.85
) -> DataFrame:
    """Rank providers by centrality in the patient flow graph."""
    return provider_pagerank(open_store(spark, source).read("encounters"), damping)
