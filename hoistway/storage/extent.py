"""Partition pruning and row filters that limit a table read to the data relevant to a batch."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from hoistway.functions import clock
from hoistway.storage.tables import LIFT_GROUP, Table

_MAX_RANGES = 8
_DAY_MICROS = clock.DAY // clock.MICROSECOND


@dataclass(frozen=True, eq=False)
class Extent:
    """The partitions to read and a row filter. If ``lift_groups`` is ``None``, each chunk is read in full."""

    chunks: set[date]
    lift_groups: set[int] | None
    is_near: Column

    @classmethod
    def of(
        cls, table: Table, df: DataFrame, span: timedelta = clock.MICROSECOND
    ) -> "Extent":
        """Compute the extent that covers each row's lift for ``span``, starting at that row's timestamp.

        The filter is limited to a few ranges so it can be pushed down to the scan. Ranges are split at the largest
        gaps between days with data, so a late-arriving row does not force a read of the weeks in between.
        Collects one row per day with data to the driver.
        """
        has_lift_key = "elevator_id" in table.key and "elevator_id" in df.columns
        has_lift_groups = has_lift_key and table.by_lift_group
        lift_id = col("elevator_id") if has_lift_key else lit(0)
        timestamp = table.instant() if table.time else clock.instant(clock.EPOCH)
        bounds_df = df.groupBy(clock.period_index(timestamp, clock.DAY)).agg(
            F.min(unix_micros(timestamp)).alias("first"),
            (F.max(unix_micros(timestamp)) + (span // clock.MICROSECOND - 1)).alias(
                "last"
            ),
            zeroifnull(F.min(lift_id)).alias("lowest"),
            zeroifnull(F.max(lift_id)).alias("highest"),
            (
                collect_set(table.partition()[LIFT_GROUP])
                if has_lift_groups
                else lit(None)
            ).alias("groups"),
        )
        daily_bounds = bounds_df.collect()
        days = sorted(day for day in daily_bounds if day.first is not None)
        split_indices = sorted(
            range(1, len(days)), key=lambda i: days[i - 1].last - days[i].first
        )[: _MAX_RANGES - 1]
        row_filter = lift_id.isNull() | timestamp.isNull()
        for start, stop in pairwise(sorted({0, *split_indices, len(days)})):
            segment = days[start:stop]
            in_time_range = timestamp.between(
                *(
                    timestamp_micros(lit(bound))
                    for bound in (segment[0].first, segment[-1].last)
                )
            )
            row_filter |= in_time_range & lift_id.between(
                min(day.lowest for day in segment), max(day.highest for day in segment)
            )
        epoch_days = {
            n
            for day in days
            for n in range(day.first // _DAY_MICROS, day.last // _DAY_MICROS + 1)
        }
        null_time_chunks = {date.min} if len(days) < len(daily_bounds) else set()
        lift_groups = (
            {group for day in daily_bounds for group in day.groups}
            if has_lift_groups
            else None
        )
        return cls(
            set(map(table.chunk_of_day, epoch_days)) | null_time_chunks,
            lift_groups,
            row_filter,
        )
