"""Mergeable time-window aggregations: merging the results for two sets of facts gives the result for their union.

The same definition is used for batch queries, streaming state, and adding late or expired facts to a window.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, window

from hoistway.functions import clock
from hoistway.operators import rules


@dataclass(frozen=True, eq=False)
class WindowedAggregation:
    """An aggregation of the facts matching ``condition``, grouped by ``keys`` and windows of length ``span``.

    ``measures`` maps each name to its merge function and per-row expression. By default, windows are tumbling and
    keyed by their start, ``bucket``. If ``every`` is set, they are sliding: one ends at each multiple of ``every``
    and is keyed by that end, ``tick``. ``derived`` columns are computed from the merged measures. All expressions
    are SQL strings.
    """

    measures: Mapping[str, tuple[str, str]]
    span: timedelta
    every: timedelta | None = None
    keys: tuple[str, ...] = ("elevator_id",)
    condition: str = "true"
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def time(self) -> str:
        return "tick" if self.every else "bucket"

    @property
    def key(self) -> list[str]:
        return [*self.keys, self.time]

    def start(self) -> Column:
        """Return the start timestamp of a row's window."""
        return (
            clock.shift_timestamp(self.time, -self.span)
            if self.every
            else col(self.time)
        )

    def parts(self, facts: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the keys, ``ts``, ``extra_cols`` and per-row measures of the facts matching ``condition``."""
        measure_exprs = (
            f"{expr} AS {name}" for name, (_, expr) in self.measures.items()
        )
        return facts.filter(self.condition).selectExpr(
            *self.keys, "ts", *extra_cols, *measure_exprs
        )

    def in_windows(self, df: DataFrame) -> DataFrame:
        """Emit each row once per window containing its ``ts``, replacing ``ts`` with the window's time column."""
        return self._named(df.select("*", self._window())).drop("ts")

    def running(
        self,
        stream: DataFrame,
        watermark_delay: timedelta,
        since: datetime | None = None,
    ) -> DataFrame:
        """Aggregate a stream of ``parts`` rows, optionally keeping only windows that start at or after ``since``.

        A window closes once a fact arrives with an event time at least ``watermark_delay`` past its end.
        """
        watermarked = stream.filter(clock.between("ts", since, None)).withWatermark(
            "ts", clock.format_interval(watermark_delay)
        )
        agg_exprs = (self.merged(name).alias(name) for name in self.measures)
        windows = watermarked.groupBy(*self.keys, self._window()).agg(*agg_exprs)
        return self._named(windows.filter(clock.between("window.start", since, None)))

    def merged(self, measure: str) -> Column:
        return call_function(self.measures[measure][0], measure)

    def merge(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge partial aggregates into one row per key and window, and add the derived columns."""
        totals = df.groupBy(*self.key, *extra_keys).agg(
            *(self.merged(name).alias(name) for name in self.measures)
        )
        return self.with_derived(totals)

    def with_derived(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {name: F.expr(expr) for name, expr in self.derived.items()}
        )

    def _window(self) -> Column:
        return window(
            "ts",
            clock.format_interval(self.span),
            clock.format_interval(self.every or self.span),
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.time, col("window.end" if self.every else "window.start")
        ).drop("window")


HOURLY_FLOOR_AGGREGATION = WindowedAggregation(
    {
        "floor_sum": ("sum", "CAST(floor_no AS bigint)"),
        "min_floor": ("min", "floor_no"),
        "max_floor": ("max", "floor_no"),
        "trip_count": ("sum", "1L"),
    },
    clock.HOUR,
    derived={"avg_floor": "floor_sum / trip_count"},
)
FLOOR_AGGREGATIONS = {
    "hour": HOURLY_FLOOR_AGGREGATION,
    "day": replace(HOURLY_FLOOR_AGGREGATION, span=clock.DAY),
}
FLEET_TRIPS = WindowedAggregation(
    {"trips": ("sum", "1L")}, rules.TICK_INTERVAL, keys=()
)
ERRORS = WindowedAggregation(
    {"error_count": ("sum", "1L")},
    rules.ERROR_SPAN,
    rules.TICK_INTERVAL,
    condition="event_type = 'ERROR'",
)
AVAILABILITY = WindowedAggregation(
    {"readings": ("sum", "1L"), "pct_sum": ("sum", "availability_pct")},
    rules.AVAILABILITY_SPAN,
    rules.TICK_INTERVAL,
    condition="availability_pct IS NOT NULL",
)
