"""Source health metrics computed from the poll log. Polls ingested more than once are deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
)

from hoistway.functions import clock, json_values
from hoistway.sources.polls import FLOOR_FEED, WEATHER_FEED, is_successful_poll

# Non-retryable and retryable HTTP statuses. A null status indicates a network failure.
PERMANENT_STATUSES = (401, 403, 404)
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Upper bounds of the latency histogram buckets in seconds, for the floor feed and for the slower feeds.
FLOOR_LATENCY_BUCKETS = ("0.1", "0.5", "1", "2.5", "5", "10", "30", "+Inf")
DEFAULT_LATENCY_BUCKETS = ("0.1", "0.5", "1", "2.5", "5", "15", "30", "+Inf")

LATENCY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
CIRCUIT_BREAKER_THRESHOLD = 5


def summarize_health(polls: DataFrame) -> DataFrame:
    """Return attempt counts, failure counts by type and the last success time, per source and feed."""
    status = col("http_status")
    outcome_conditions = {
        "successes": is_successful_poll(),
        "permanent_failures": status.isin(*PERMANENT_STATUSES),
        "transient_failures": status.isNull() | status.isin(*TRANSIENT_STATUSES),
    }
    counts = {
        name: count_if(condition) for name, condition in outcome_conditions.items()
    }
    return (
        _deduplicate_polls(polls, "source_name", "feed", "fetched_at", "http_status")
        .groupBy("source_name", "feed")
        .agg(
            F.count("*").alias("attempts"),
            *(count.alias(name) for name, count in counts.items()),
            (F.count("*") - sum(counts.values())).alias("other_failures"),
            F.max(when(is_successful_poll(), col("fetched_at"))).alias("last_success"),
        )
    )


def count_unparseable_bodies(polls: DataFrame) -> DataFrame:
    """Count successful polls per source and feed, and those with a malformed JSON body, which all loads skip."""
    is_malformed = json_values.parse("body").isNull() & ~trim(
        "body", lit(" \t\r\n")
    ).eqNullSafe("null")
    flagged_polls = polls.filter(is_successful_poll()).withColumn(
        "unreadable_at", when(is_malformed, col("fetched_at"))
    )
    return (
        _deduplicate_polls(flagged_polls, "source_name", "feed", "unreadable_at")
        .groupBy("source_name", "feed")
        .agg(
            F.count("*").alias("successes"),
            F.count("unreadable_at").alias("unreadable"),
            F.max("unreadable_at").alias("last_unreadable"),
        )
    )


def latency_histogram(
    polls: DataFrame,
    floor_bounds: Sequence[str] = FLOOR_LATENCY_BUCKETS,
    default_bounds: Sequence[str] = DEFAULT_LATENCY_BUCKETS,
) -> DataFrame:
    """Compute a cumulative latency histogram per source and feed, with one row per bucket."""

    def count_by_bucket(bounds: Sequence[str]) -> Column:
        cumulative_counts = (
            count_if(col("duration_s") <= float(bound)) for bound in bounds
        )
        return map_from_arrays(lit(list(bounds)), array(*cumulative_counts))

    counts = when(col("feed") == FLOOR_FEED, count_by_bucket(floor_bounds)).otherwise(
        count_by_bucket(default_bounds)
    )
    histograms = (
        _select_timed_polls(polls, "source_name", "feed")
        .groupBy("source_name", "feed")
        .agg(
            counts.alias("buckets"),
            F.count("*").alias("poll_count"),
            F.sum("duration_s").alias("duration_sum"),
        )
    )
    exploded_buckets = explode("buckets").alias("upper_bound", "polls_within")
    return histograms.select(
        "source_name", "feed", exploded_buckets, "poll_count", "duration_sum"
    )


def latency_quantiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate median and tail latency per feed and UTC hour, using mergeable sketches with rank error 1/accuracy."""
    quantiles = percentile_approx(
        "duration_s", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        _select_timed_polls(
            polls,
            "feed",
            clock.period_start("fetched_at", clock.HOUR).alias("hour_start"),
        )
        .groupBy("feed", "hour_start")
        .agg(
            F.count("*").alias("poll_count"),
            *(quantiles[i].alias(q) for i, q in enumerate(LATENCY_QUANTILES)),
        )
    )


def detect_outages(
    polls: DataFrame,
    threshold: int = CIRCUIT_BREAKER_THRESHOLD,
    slice_length: timedelta = 10 * clock.MINUTE,
) -> DataFrame:
    """Find runs of at least ``threshold`` consecutive failed polls, per source and poller.

    To avoid sorting a high-volume source in a single task, runs are first detected within time slices. Only the
    partial runs at slice boundaries (at most two per slice) are then merged. The result does not depend
    on ``slice_length``.
    """
    is_recovered = col("recovered_at").isNotNull()
    is_complete = (col("run") > 0) & is_recovered
    partial_runs = _find_partial_failure_runs(polls, threshold, slice_length).filter(
        ~is_complete | (col("failures") >= threshold)
    )

    # Complete runs stay partitioned by slice. A source's boundary runs share the partition with a null own_slice.
    partition_keys = ["source_name", "poller", "own_slice"]
    preceding_window = Window.orderBy("slice", "run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    outage_runs = (
        partial_runs.withColumn("own_slice", when(is_complete, col("slice")))
        .withColumn(
            "outage",
            F.count("recovered_at").over(preceding_window.partitionBy(*partition_keys)),
        )
        .withColumn(
            "failed_before",
            F.sum("failures").over(
                preceding_window.partitionBy(*partition_keys, "outage")
            ),
        )
    )
    failures_to_trip = threshold - coalesce("failed_before", lit(0))
    tripped_at = when(
        failures_to_trip > 0,
        try_element_at("first_times", failures_to_trip.try_cast("int")),
    )
    return (
        outage_runs.groupBy(*partition_keys, "outage")
        .agg(
            F.min("first")["poll_id"].alias("first_poll_id"),
            F.min("first")["fetched_at"].alias("started_at"),
            F.max(tripped_at).alias("tripped_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .filter(col("failures") >= threshold)
        .drop("own_slice", "outage")
    )


def _find_partial_failure_runs(
    polls: DataFrame, threshold: int, slice_length: timedelta
) -> DataFrame:
    """Split each time slice's polls into runs after every success. ``run`` is the zero-based index in the slice."""
    feed = col("feed")
    failed = col("failed")
    fetched_at = col("fetched_at")
    attempts = _deduplicate_polls(
        polls,
        "source_name",
        # The controller feeds share one connection and therefore one circuit breaker.
        when(feed.isin(FLOOR_FEED, WEATHER_FEED), feed)
        .otherwise("controller")
        .alias("poller"),
        "fetched_at",
        coalesce(~is_successful_poll(), lit(True)).alias("failed"),
    ).withColumn("slice", clock.period_index("fetched_at", slice_length))
    slice_window = Window.partitionBy("source_name", "poller", "slice").orderBy(
        "fetched_at", "poll_id"
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    # Keep a success only if it can end a run: it follows a failure or is the first poll in its slice.
    attempts_with_run = attempts.withColumns(
        {
            "run": count_if(~failed).over(preceding_window),
            "after_failure": lag("failed", 1, True).over(slice_window),
            "is_early": count_if(failed).over(slice_window.rowsBetween(-threshold, -1))
            < threshold,
        }
    ).filter(failed | col("after_failure"))
    return attempts_with_run.groupBy("source_name", "poller", "slice", "run").agg(
        count_if(failed).alias("failures"),
        F.min(when(failed, struct(fetched_at, "poll_id"))).alias("first"),
        sort_array(collect_list(when(failed & col("is_early"), fetched_at))).alias(
            "first_times"
        ),
        F.max(when(failed, fetched_at)).alias("last_failure_at"),
        F.max(when(~failed, fetched_at)).alias("recovered_at"),
    )


def _select_timed_polls(polls: DataFrame, *columns: Column | str) -> DataFrame:
    return _deduplicate_polls(
        polls.filter(col("duration_s").isNotNull()), "duration_s", *columns
    )


def _deduplicate_polls(polls: DataFrame, *columns: Column | str) -> DataFrame:
    # Rows with the same poll_id are exact duplicates, so project first to avoid shuffling the response bodies.
    return polls.select("poll_id", *columns).distinct()
