"""Connected components of members linked by shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from claimloom.operators.graph import connected_components
from claimloom.operators.joins import join_summary
from claimloom.scratch import materialize
from claimloom.sources.stores import Location, open_store


def card_groups(cards: DataFrame) -> DataFrame:
    """Return each cardholder's group ID (its lowest member ID) and the group's member and card counts.

    Each holder of a card is linked only to the holder with the lowest ID. Most cards have a single
    holder, so they produce no edges and are excluded from the iteration.
    """
    card_holders = (
        cards.select("id", col("beneficiary_id").alias("member_id")).dropna().distinct()
    )
    first_holders = card_holders.groupBy("id").agg(
        F.min("member_id").alias("first_holder")
    )
    card_holders = materialize(
        join_summary(card_holders, first_holders, ["id"]).drop("id")
    )
    components = connected_components(card_holders).withColumnRenamed(
        "node", "member_id"
    )

    # Attribute each card to its first holder so the group sum does not double-count shared cards.
    members = card_holders.groupBy("member_id").agg(
        count_if(col("member_id") == col("first_holder")).alias("cards")
    )
    members = members.join(components, "member_id", "left")
    members = materialize(
        members.select(
            "member_id", coalesce("component", "member_id").alias("group_id"), "cards"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_members"), F.sum("cards").alias("group_cards")
    )
    return join_summary(members, groups, ["group_id"]).select(
        "member_id", "group_id", "group_members", "group_cards"
    )


def member_card_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Find groups of members linked directly or transitively by shared cards, for misuse review."""
    return card_groups(open_store(spark, source).read("cards"))
