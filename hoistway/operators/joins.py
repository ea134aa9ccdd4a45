"""Joins to the registry.

The registry grows with the fleet, so nothing here forces a broadcast. Spark broadcasts it while it stays
under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles. Reports aggregate first to avoid
joining raw fact rows. Where fact rows must be joined, skewed keys are split across tasks.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

NUM_SALT_BUCKETS = 32


def salted_join(
    facts: DataFrame, registry: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join fact rows to a registry table, salting the join key to avoid skew from hot or null keys.

    If the registry is too large to broadcast, it is replicated ``NUM_SALT_BUCKETS`` times and each fact row is
    salted with a hash of its ``spread_by`` column. ``how`` must be an inner, left or semi join.
    """
    broadcast_threshold = (
        facts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        int(str(registry._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= broadcast_threshold
    ):
        return facts.join(registry, key, how)
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS))
    )
    salted_registry = registry.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_registry, [key, "_salt"], how).drop("_salt")


def with_lift(
    df: DataFrame, lifts: DataFrame, *attributes: str, spread_by: str | None = None
) -> DataFrame:
    """Inner join ``df`` to ``lifts``, placing the lift's id, name and any extra ``attributes`` first.

    For unaggregated fact rows, pass ``spread_by`` as the column to hash for a salted join.
    """
    lift_cols = ["elevator_id", "elevator_name", *attributes]
    other_cols = [column for column in df.columns if column != "elevator_id"]
    lookup = lifts.select(*lift_cols)
    joined = (
        salted_join(df, lookup, "elevator_id", spread_by)
        if spread_by
        else df.join(lookup, "elevator_id")
    )
    return joined.select(*lift_cols, *other_cols)


def left_join_to_lifts(summaries: DataFrame, lifts: DataFrame) -> DataFrame:
    """Return one row per registered lift, with nulls where ``summaries`` has no match."""
    return lifts.select("elevator_id", "elevator_name").join(
        summaries, "elevator_id", "left"
    )


def with_station(df: DataFrame, lifts: DataFrame) -> DataFrame:
    """Add each lift's ``station_id``, dropping rows for lifts without a weather station."""
    return df.join(lifts.select("elevator_id", "station_id").dropna(), "elevator_id")


def group_across_lifts(
    summaries: DataFrame, lifts: DataFrame, *group_cols: str, per_station: bool = False
) -> GroupedData:
    """Group the summaries of registered lifts by ``group_cols``, either fleet-wide or per weather station."""
    if per_station:
        return with_station(summaries, lifts).groupBy("station_id", *group_cols)
    return summaries.join(lifts.select("elevator_id"), "elevator_id").groupBy(
        *group_cols
    )


def join_aggregate(
    facts: DataFrame, aggregate: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join fact rows to an aggregate with one row per ``key``, allowing skew join optimization.

    Adaptive execution splits a skewed join only if both sides come straight from the join's own shuffle.
    An aggregate is already partitioned by its key and would skip that shuffle, so it is rebalanced first.
    """
    return facts.join(aggregate.hint("rebalance"), key, how)
