"""Read access to a directory of tables, filtered by lift and time range."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoistway.functions import clock
from hoistway.operators.doors import DOORS
from hoistway.storage import layout, tables
from hoistway.storage.tables import Table


@dataclass(frozen=True)
class Scope:
    """A dashboard filter on exact lift names, an inclusive time range and doors.

    ``lifts=None`` selects all lifts. A ``start`` or ``end`` of ``None`` leaves that side unbounded.
    """

    lifts: Sequence[str] | None = None
    start: datetime | None = None
    end: datetime | None = None
    doors: Sequence[str] = DOORS

    @classmethod
    def of_lift(cls, name: str | None) -> "Scope":
        """Create a scope for one lift, or for all lifts if ``name`` is ``None``."""
        return cls(None if name is None else (name,))

    def over(self, start: datetime | None, end: datetime | None) -> "Scope":
        """Return a copy with the given time range."""
        return replace(self, start=start, end=end)

    def trailing(self, as_of: datetime, lookback: timedelta) -> "Scope":
        """Return a copy with the time range ``[as_of - lookback, as_of)``."""
        return self.over(clock.as_utc(as_of) - lookback, None).before(as_of)

    def before(self, as_of: datetime) -> "Scope":
        return replace(self, end=clock.as_utc(as_of) - clock.MICROSECOND)

    def bounds(self, as_of: datetime, lookback: timedelta) -> tuple[datetime, datetime]:
        """Return ``(start, end)`` in UTC, defaulting ``end`` to ``as_of`` and ``start`` to ``end - lookback``."""
        end = clock.as_utc(self.end or as_of)
        return clock.as_utc(self.start or end - lookback), end

    def select_lifts(self, lifts: DataFrame) -> DataFrame:
        return (
            lifts
            if self.lifts is None
            else lifts.filter(col("elevator_name").isin(*self.lifts))
        )

    def select_facts(self, facts: DataFrame, lifts: DataFrame) -> DataFrame:
        """Filter ``facts`` to the selected lifts.

        Collects the lift IDs (at most one per name) so the filter can be pushed down to the scan.
        """
        if self.lifts is None:
            return facts
        lift_ids = [
            row.elevator_id
            for row in self.select_lifts(lifts).select("elevator_id").collect()
        ]
        return facts.filter(col("elevator_id").isin(lift_ids))


FULL_SCOPE = Scope()


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder`` (a snapshot or a store), filtered by ``scope``."""

    spark: SparkSession
    folder: str
    scope: Scope = FULL_SCOPE

    def read(self, table: Table) -> DataFrame:
        df = layout.read(
            self.spark, self.folder, table, self.scope.start, self.scope.end
        ).drop(*table.lineage)
        if "elevator_name" in table.columns:
            return self.scope.select_lifts(df)
        if self.scope.lifts is not None and "elevator_id" in table.columns:
            return self.scope.select_facts(df, self.lifts)
        return df

    @property
    def lifts(self) -> DataFrame:
        return self.read(tables.LIFTS)

    @property
    def sensors(self) -> DataFrame:
        return self.read(tables.SENSORS)

    @property
    def events(self) -> DataFrame:
        return self.read(tables.EVENTS)

    @property
    def faults(self) -> DataFrame:
        return self.read(tables.FAULTS)

    @property
    def availability(self) -> DataFrame:
        return self.read(tables.AVAILABILITY)

    @property
    def door_stats(self) -> DataFrame:
        return self.read(tables.DOOR_STATS)

    @property
    def selected_doors(self) -> DataFrame:
        return self.door_stats.filter(col("door").isin(*self.scope.doors))

    @property
    def hourly_stats(self) -> DataFrame:
        return self.read(tables.HOURLY_STATS)

    @property
    def daily_weather(self) -> DataFrame:
        return self.read(tables.DAILY_WEATHER)

    @property
    def hourly_weather(self) -> DataFrame:
        return self.read(tables.HOURLY_WEATHER)

    @property
    def polls(self) -> DataFrame:
        return self.read(tables.POLLS)

    @property
    def import_files(self) -> DataFrame:
        return self.read(tables.IMPORT_FILES)
