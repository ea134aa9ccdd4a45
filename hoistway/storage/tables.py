"""Schema, key and partitioning definitions for every table. Nothing is inferred from files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    unix_date,
)

from hoistway.functions import clock

# The time column of the tables that get one chunk per run.
GENERATION = "forecast_date"

CHUNK = "chunk"
LIFT_GROUP = "lift_group"
BATCH = "batch_id"
EXPIRY = "expiry"

# Blocks of 1,024 consecutive lift ids map to groups round-robin, so a small fleet uses one group and a large one all.
# Each group adds a file per chunk, so the count is kept low; fleet growth increases file size rather than file count.
_GROUP_BITS, LIFT_GROUPS = 10, 8


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a table in the store.

    Rows are partitioned by ``time`` into epoch-aligned chunks of ``chunk_length``; a table without a time column
    has a single chunk. ``by_lift_group`` subpartitions each chunk, so that an update rewrites only part of the
    fleet's data. A ``batched`` table is updated frequently, so it is append-only and merged on read: its files have
    a ``batch_id``, and the row with the highest id is the current one for each key. With ``distinct_batches``, keys
    are unique within a batch id. A registry is a small table that is overwritten in full.

    ``lineage`` columns record which poll or service wrote a row, so that loads are idempotent. They are null for
    rows from any other source and may be missing from files. A table with ``starts_empty`` holds the results of the
    store's own jobs, so it is not copied from the snapshot.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    time: str | None = "ts"
    chunk_length: timedelta = clock.WEEK
    lineage: Mapping[str, str] = field(default_factory=dict)
    by_lift_group: bool = False
    batched: bool = False
    distinct_batches: bool = False
    is_registry: bool = False
    starts_empty: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}

    @property
    def file_columns(self) -> dict[str, str]:
        return self.stored_columns | ({BATCH: "bigint"} if self.batched else {})

    @property
    def partition_columns(self) -> dict[str, str]:
        return {CHUNK: "date"} | ({LIFT_GROUP: "int"} if self.by_lift_group else {})

    @property
    def writes_span_chunks(self) -> bool:
        """Whether a write can span multiple chunks. If not, its rows do not need to be shuffled first."""
        return self.time not in (None, GENERATION)

    @property
    def schema(self) -> str:
        return to_ddl(self.stored_columns)

    @property
    def file_schema(self) -> str:
        return to_ddl(self.file_columns)

    def path(self, base_dir: str) -> str:
        return f"{base_dir.rstrip('/')}/{self.name}.parquet"

    def conform(self, df: DataFrame, *further: str) -> DataFrame:
        """Project and cast ``df`` to the schema, plus ``further`` expressions. Missing lineage columns become null."""
        missing_lineage = self.lineage.keys() - set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_lineage else name} AS {data_type}) AS {name}"
                for name, data_type in self.stored_columns.items()
            ),
            *further,
        )

    def row(self, spark: SparkSession, **values: object) -> DataFrame:
        """Build a single-row DataFrame with the table's schema. Unspecified columns are null."""
        columns = (lit(values.get(name)).alias(name) for name in self.columns)
        return self.conform(spark.range(1, numPartitions=1).select(*columns))

    def instant(self) -> Column:
        """Return the time column as a timestamp: midnight UTC for a date, or null if there is no time column."""
        if self.time is None:
            return lit(None).cast("timestamp")
        return (
            clock.at_utc_hour(self.time)
            if self.columns[self.time] == "date"
            else col(self.time)
        )

    def chunk(self) -> Column:
        """Return the start date of each row's chunk, clamped to the years 1 to 9999 for out-of-range times."""
        if self.time is None:
            return lit(clock.EPOCH.date())
        start_day = (
            clock.period_index(self.instant(), self.chunk_length)
            * self.chunk_length.days
        )
        min_day, max_day = (
            lit(clock.epoch_days(bound)) for bound in (date.min, date.max)
        )
        return date_from_unix_date(
            least(greatest(start_day, min_day), max_day).cast("int")
        )

    def partition(self, num_groups: int = LIFT_GROUPS) -> dict[str, Column]:
        """Return the expression for each of the ``partition_columns``."""
        lift_group = expr(
            f"CAST(pmod(shiftright(coalesce(elevator_id, 0), {_GROUP_BITS}), {num_groups}) AS int)"
        )
        return {CHUNK: self.chunk()} | (
            {LIFT_GROUP: lift_group} if self.by_lift_group else {}
        )

    def in_chunks(self, chunks: Collection[date]) -> Column:
        """Return a predicate matching rows in the chunks with the given start dates."""
        days_sql = ", ".join(str(clock.epoch_days(chunk)) for chunk in sorted(chunks))
        return array_contains(
            expr(f"CAST(array({days_sql}) AS array<int>)"), unix_date(self.chunk())
        )

    def chunk_of(self, ts: date | datetime, later: int = 0) -> date:
        """Return the start date of the chunk containing ``ts``, offset by ``later`` chunks."""
        day = clock.as_utc(ts).date() if isinstance(ts, datetime) else ts
        return self.chunk_of_day(clock.epoch_days(day) + later * self.chunk_length.days)

    def chunk_of_day(self, epoch_day: int) -> date:
        """Return the start date of the chunk containing ``epoch_day``, given in days since the epoch."""
        start = epoch_day - epoch_day % self.chunk_length.days
        return (
            clock.EPOCH.date()
            + min(max(start, clock.epoch_days(date.min)), clock.epoch_days(date.max))
            * clock.DAY
        )

    def during(self, start: datetime | None, end: datetime | None) -> Column:
        """Return a predicate for the inclusive time range. A date matches if the range overlaps that day."""
        if self.columns[self.time] != "date":
            return clock.between(self.time, start, end)
        start_date = clock.as_utc(start).date() if start else date.min
        end_date = clock.as_utc(end).date() if end else date.max
        return col(self.time).between(start_date.isoformat(), end_date.isoformat())


FOUR_WEEKS = 4 * clock.WEEK
_SERVICE = {"service": "string"}
_POLL = {"poll_id": "bigint", **_SERVICE}
_NEWEST_POLL = {"fetched_at": "timestamp", **_POLL}


def _to_struct_ddl(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def _expired(table: Table, **further: str) -> Table:
    """Define an aggregate table's companion, which holds the totals of the facts removed by each expiry run."""
    columns = {**table.columns, **further, EXPIRY: "string"}
    unbatched = replace(table, batched=False, distinct_batches=False)
    return replace(
        unbatched,
        name=f"{table.name}_expired",
        columns=columns,
        key=(*table.key, EXPIRY),
    )


# Registry

LIFTS = Table(
    "elevators",
    {
        "elevator_id": "bigint",
        "elevator_name": "string",
        "site": "string",
        "max_floor": "int",
        "meta": "string",
        "station_id": "string",
    },
    key=("elevator_id",),
    time=None,
    is_registry=True,
)
SENSORS = Table(
    "sensors",
    {
        "sensor_id": "bigint",
        "elevator_id": "bigint",
        "sensor_type": "string",
        "sensor_name": "string",
        "endpoint": "string",
        "meta": "string",
        "is_active": "boolean",
        "registered_at": "timestamp",
    },
    key=("sensor_id",),
    time=None,
    is_registry=True,
)
ISSUED_IDS = Table(
    "issued_ids",
    {"table_name": "string", "highest_id": "bigint"},
    ("table_name", "highest_id"),
    None,
)

# Telemetry

EVENTS = Table(
    "elevator_events",
    {
        "elevator_id": "bigint",
        "ts": "timestamp",
        "floor_no": "smallint",
        "event_source": "string",
        "sensor_id": "bigint",
        "attrs": "string",
        "quality_flag": "smallint",
    },
    key=("elevator_id", "ts"),
    lineage=_POLL,
    by_lift_group=True,
)
FAULTS = Table(
    "elevator_errors",
    {
        "elevator_id": "bigint",
        "ts": "timestamp",
        "api_event_id": "string",
        "event_type": "string",
        "category": "string",
        "floor_no": "smallint",
        "pos_mm": "int",
        "e4_id": "string",
        "fst_id": "string",
        "details": "string",
    },
    key=("elevator_id", "ts", "api_event_id"),
    lineage=_POLL,
)
AVAILABILITY = Table(
    "elevator_availability",
    {
        "elevator_id": "bigint",
        "ts": "timestamp",
        "availability_pct": "double",
        "availability_level": "string",
        "lift_condition": "string",
        "operating_category": "string",
        "is_online": "boolean",
    },
    key=("elevator_id", "ts", "poll_id"),
    lineage=_POLL,
)
DOOR_STATS = Table(
    "elevator_door_stats",
    {
        "elevator_id": "bigint",
        "ts": "timestamp",
        "door": "string",
        "floor_no": "smallint",
        "avg_opening_ms": "int",
        "avg_closing_ms": "int",
        "reversing_count": "int",
        "cycles_count": "int",
        "photocell_activations": "int",
        "photocell_time_ms": "int",
    },
    key=("elevator_id", "ts", "door"),
    lineage=_POLL,
)
COUNT_MEASURES = {
    "car_calls": "int",
    "landing_calls": "int",
    "standard_drives": "int",
    "park_drives": "int",
    "motor_start_up": "int",
    "motor_start_down": "int",
    "total_distance_mm": "bigint",
    "avg_car_calls_main": "double",
    "avg_car_loading": "double",
}
DURATION_MEASURES = {
    "drive_ms": "bigint",
    "idle_ms": "bigint",
    "drive_up_ms": "bigint",
    "drive_down_ms": "bigint",
    "loading_ms": "bigint",
    "light_off_ms": "bigint",
    "esm_sleep_ms": "bigint",
}
HOURLY_STATS = Table(
    "elevator_hourly_stats",
    {
        "elevator_id": "bigint",
        "ts": "timestamp",
        "counts": _to_struct_ddl(COUNT_MEASURES),
        "durations": _to_struct_ddl(DURATION_MEASURES),
    },
    key=("elevator_id", "ts"),
    lineage={
        f"{feed}_{name}": data_type
        for feed in ("counts", "durations")
        for name, data_type in _POLL.items()
    },
    batched=True,
)
CORRECTIONS = Table(
    "elevator_corrections",
    {
        "correction_id": "bigint",
        "original_time": "timestamp",
        "elevator_id": "bigint",
        "old_floor": "smallint",
        "new_floor": "smallint",
        "reason": "string",
        "corrected_at": "timestamp",
        "corrected_by": "string",
    },
    key=("correction_id",),
    time="original_time",
    chunk_length=FOUR_WEEKS,
)

# Weather

DAILY_WEATHER = Table(
    "weather_observations",
    {
        "station_id": "string",
        "ts": "timestamp",
        "temperature_min": "double",
        "temperature_max": "double",
        "temperature_avg": "double",
        "precipitation": "double",
        "wind_speed": "double",
        "sunshine_min": "int",
        "icon": "int",
        "weather_source": "string",
    },
    key=("station_id", "ts"),
    chunk_length=FOUR_WEEKS,
    lineage=_NEWEST_POLL,
    batched=True,
)
HOURLY_WEATHER = Table(
    "weather_hourly",
    {
        "station_id": "string",
        "ts": "timestamp",
        "temperature": "double",
        "precipitation": "double",
    },
    key=("station_id", "ts"),
    lineage=_NEWEST_POLL,
    batched=True,
)

# Raw input

POLLS = Table(
    "api_polls",
    {
        "poll_id": "bigint",
        "source_name": "string",
        "feed": "string",
        "url": "string",
        "name_path": "string",
        "floor_path": "string",
        "name_override": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "duration_s": "double",
        "body": "string",
    },
    key=("poll_id",),
    time="fetched_at",
)
IMPORT_FILES = Table(
    "import_files",
    {"file_name": "string", "station_id": "string", "file_bytes": "binary"},
    key=("file_name",),
    time=None,
)

# Ingestion logs. These are retained longer than the facts, so redelivered input is never counted twice.

_TAKEN_POLL = {"poll_id": "bigint", "fetched_at": "timestamp"}
_FLOOR_COUNTS = dict.fromkeys(
    ("records", "dead_letters", "out_of_range", "accepted"), "bigint"
)
TAKEN_FLOOR_POLLS = Table(
    "taken_floor_polls",
    {**_TAKEN_POLL, "source_name": "string", **_FLOOR_COUNTS},
    key=("poll_id",),
    time="fetched_at",
    lineage=_SERVICE,
)
TAKEN_FAULT_POLLS = Table("taken_fault_polls", _TAKEN_POLL, ("poll_id",), "fetched_at")
TAKEN_AVAILABILITY_POLLS = replace(TAKEN_FAULT_POLLS, name="taken_availability_polls")
TAKEN_FILES = Table(
    "taken_floor_files",
    {"file_name": "string", "digest": "bigint"},
    ("file_name", "digest"),
    None,
)
WAITING_POLLS = replace(POLLS, name="waiting_floor_polls")

# Dead letters and rejected input

DEAD_LETTERS = Table(
    "dead_letters",
    {
        "poll_id": "bigint",
        "list_index": "int",
        "attempted_at": "timestamp",
        "payload": "string",
        "error_msg": "string",
        "retry_count": "int",
        "resolved_at": "timestamp",
    },
    key=("poll_id", "list_index"),
    time="attempted_at",
    lineage=_SERVICE,
)
REFUSED_POLLS = replace(TAKEN_FLOOR_POLLS, name="refused_floor_polls")
# Dead-letter queue written directly by a legacy poller. The source polls were not retained.
INHERITED_DEAD_LETTERS = Table(
    "elevator_events_dlq",
    {
        "letter_id": "bigint",
        "attempted_at": "timestamp",
        "payload": "string",
        "error_msg": "string",
        "retry_count": "int",
        "resolved_at": "timestamp",
    },
    key=("letter_id",),
    time="attempted_at",
)
_POLL_RECORD = {"poll_id": "bigint", "list_index": "int", "fetched_at": "timestamp"}
REJECTED_FLOORS = Table(
    "rejected_floors",
    {
        **_POLL_RECORD,
        "source_name": "string",
        "elevator_id": "bigint",
        "floor_no": "bigint",
        "floor_text": "string",
    },
    key=("poll_id", "list_index"),
    time="fetched_at",
)
REJECTED_WEATHER_DAYS = Table(
    "rejected_weather_days",
    {
        **_POLL_RECORD,
        "station_id": "string",
        "ts": "timestamp",
        "temperature_avg": "double",
    },
    key=("poll_id", "list_index"),
    time="fetched_at",
)
REJECTED_WEATHER_HOURS = Table(
    "rejected_weather_hours",
    {**_POLL_RECORD, "station_id": "string", "start_ms": "bigint", "step_ms": "bigint"},
    key=("poll_id", "list_index"),
    time="fetched_at",
)
REJECTED_EVENTS = Table(
    "rejected_events",
    {**EVENTS.columns, "broken_rules": "array<string>"},
    key=EVENTS.key,
    chunk_length=FOUR_WEEKS,
)
_FAILED_FILE = {"file_name": "string", "attempted_at": "timestamp", "outcome": "string"}
FAILED_FLOOR_FILES = Table(
    "failed_floor_files",
    _FAILED_FILE,
    ("file_name", "attempted_at"),
    time="attempted_at",
)
FAILED_ARCHIVES = Table(
    "failed_archives", _FAILED_FILE, ("file_name", "attempted_at"), time="attempted_at"
)
CORRECTION_AUDIT = Table(
    "correction_audit",
    {
        "correction_id": "bigint",
        "elevator_id": "bigint",
        "ts": "timestamp",
        "new_floor": "smallint",
        "previous_floor": "smallint",
        "outcome": "string",
        "is_open": "boolean",
    },
    key=("correction_id",),
    chunk_length=FOUR_WEEKS,
    batched=True,
)

# Rollups

_ROLLUP_COLUMNS = {
    "elevator_id": "bigint",
    "bucket": "timestamp",
    "avg_floor": "double",
    "min_floor": "smallint",
    "max_floor": "smallint",
    "trip_count": "bigint",
}
HOURLY_ROLLUP = Table(
    "floor_rollup_hourly",
    _ROLLUP_COLUMNS,
    ("elevator_id", "bucket"),
    "bucket",
    batched=True,
    distinct_batches=True,
)
DAILY_ROLLUP = replace(
    HOURLY_ROLLUP, name="floor_rollup_daily", chunk_length=FOUR_WEEKS
)
EXPIRED_HOURS = _expired(HOURLY_ROLLUP, floor_sum="bigint")
FLEET_TRIPS = Table(
    "fleet_trips",
    {"bucket": "timestamp", "trips": "bigint"},
    ("bucket",),
    "bucket",
    FOUR_WEEKS,
    batched=True,
)
EXPIRED_FLEET_TRIPS = _expired(FLEET_TRIPS)

# Daily run history

CATCH_UP_COUNTS = Table(
    "catch_up_counts",
    {
        "run_at": "timestamp",
        "elevator_id": "bigint",
        "day": "date",
        "added_events": "bigint",
        "changed_floors": "bigint",
    },
    key=("run_at", "elevator_id", "day"),
    time="run_at",
    chunk_length=FOUR_WEEKS,
)
FINISHED_STEPS = Table(
    "finished_steps",
    {"as_of": "timestamp", "run_no": "int", "step": "string"},
    key=("as_of", "run_no", "step"),
    time="as_of",
    chunk_length=FOUR_WEEKS,
    starts_empty=True,
)

# Alerts

ALERT_LOG = Table(
    "alert_log",
    {
        "elevator_name": "string",
        "check_day": "date",
        "triggered_at": "timestamp",
        "severity": "string",
        "z_score": "double",
        "trips": "bigint",
        "expected": "double",
        "message": "string",
    },
    key=("elevator_name", "check_day"),
    time="check_day",
    chunk_length=FOUR_WEEKS,
    starts_empty=True,
)
_NORM_DAY = {
    "day": "date",
    "trips": "bigint",
    "last_counted": "timestamp",
    "first_waiting": "timestamp",
}
TRIP_NORMS = Table(
    "trip_norms",
    {
        "elevator_id": "bigint",
        "day_of_week": "int",
        "sample_days": "bigint",
        "total_trips": "bigint",
        "total_squares": "decimal(38,0)",
        "days": f"array<{_to_struct_ddl(_NORM_DAY)}>",
    },
    key=("elevator_id", "day_of_week"),
    time=None,
    batched=True,
    starts_empty=True,
)
RULE_STATES = Table(
    "rule_states",
    {
        "rule_name": "string",
        "tick": "timestamp",
        "reading": "double",
        "state": "string",
        "severity": "string",
        "is_alerting": "boolean",
        "error": "string",
    },
    key=("rule_name", "tick"),
    time="tick",
    chunk_length=FOUR_WEEKS,
)

# Forecasts: one chunk per run

QUANTILE_MODEL = {
    "quantile_pct": "int",
    "baseline_loss": "double",
    "train_loss": "double",
    "tree_count": "int",
    "split_counts": "array<bigint>",
    "start_value": "double",
    "trees": "binary",
}
# A lift's forecast inputs: its most recent history and its target days. Null for training-only runs.
OUTLOOK = {"recent": "array<double>", "ahead": "array<double>"}
FORECAST_MODELS = Table(
    "forecast_models",
    {
        "elevator_id": "bigint",
        "forecast_date": "date",
        "train_rows": "int",
        "feature_count": "int",
        "models": f"array<{_to_struct_ddl(QUANTILE_MODEL)}>",
        "error": "string",
        **OUTLOOK,
    },
    key=("elevator_id", "forecast_date"),
    time=GENERATION,
    chunk_length=clock.DAY,
)
FORECASTS = Table(
    "elevator_forecast",
    {
        "elevator_id": "bigint",
        "elevator_name": "string",
        "ts": "timestamp",
        "model": "string",
        "forecast_date": "date",
        "yhat": "double",
        "yhat_lower": "double",
        "yhat_upper": "double",
    },
    key=("elevator_id", "ts", "model", "forecast_date"),
    time=GENERATION,
    chunk_length=clock.DAY,
    starts_empty=True,
)
FORECAST_RUNS = Table(
    "forecast_runs",
    {
        "elevator_id": "bigint",
        "elevator_name": "string",
        "forecast_date": "date",
        "history_days": "int",
        "evaluated": "boolean",
        "outcome": "string",
        "forecast_days": "int",
        "start_day": "date",
        "min_yhat": "double",
        "max_yhat": "double",
        "mean_half_width": "double",
        "mae": "double",
        "rmse": "double",
        "mape": "double",
        "coverage": "double",
        "error": "string",
    },
    key=("elevator_id", "forecast_date"),
    time=GENERATION,
    chunk_length=clock.DAY,
)

# Maintained by the streaming services

LIVE_ROLLUP = Table(
    "live_floor_rollup",
    {"grain": "string", **_ROLLUP_COLUMNS, "floor_sum": "bigint"},
    key=("grain", "elevator_id", "bucket"),
    time="bucket",
    chunk_length=FOUR_WEEKS,
    batched=True,
)
LAST_KNOWN_FLOOR = Table(
    "last_known_floor",
    {"elevator_id": "bigint", "current_floor": "smallint", "last_seen": "timestamp"},
    key=("elevator_id",),
    time=None,
    batched=True,
)
DISTINCT_READINGS = Table(
    "distinct_readings",
    {"feed": "string", "source_name": "string", "ts": "timestamp", "item": "string"},
    key=("feed", "source_name", "ts", "item"),
)

# Trailing one-hour windows at each tick, both for facts that arrive as files and for facts in the store.
_LIFT_TICK = {"elevator_id": "bigint", "tick": "timestamp"}
ERROR_WINDOWS = Table(
    "error_windows",
    {**_LIFT_TICK, "error_count": "bigint"},
    tuple(_LIFT_TICK),
    "tick",
    FOUR_WEEKS,
    batched=True,
)
AVAILABILITY_WINDOWS = replace(
    ERROR_WINDOWS,
    name="availability_windows",
    columns={**_LIFT_TICK, "readings": "bigint", "pct_sum": "double"},
)
STORED_ERROR_WINDOWS = replace(ERROR_WINDOWS, name="stored_error_windows")
STORED_AVAILABILITY_WINDOWS = replace(
    AVAILABILITY_WINDOWS, name="stored_availability_windows"
)
EXPIRED_ERROR_WINDOWS = _expired(STORED_ERROR_WINDOWS)
EXPIRED_AVAILABILITY_WINDOWS = _expired(STORED_AVAILABILITY_WINDOWS)

_STATE_CHANGE = {"previous_state": "string", "state": "string", "rule_value": "double"}
LIFT_ALERTS = Table(
    "lift_alerts",
    {"rule_name": "string", **_LIFT_TICK, **_STATE_CHANGE, "withdrawn": "boolean"},
    key=("rule_name", *_LIFT_TICK),
    time="tick",
    chunk_length=FOUR_WEEKS,
    batched=True,
)
AVAILABILITY_ALERTS = replace(LIFT_ALERTS, name="availability_alerts")
USAGE_ALERTS = replace(
    LIFT_ALERTS,
    name="usage_alerts",
    columns={
        "rule_name": "string",
        "tick": "timestamp",
        **_STATE_CHANGE,
        "severity": "string",
        "withdrawn": "boolean",
    },
    key=("rule_name", "tick"),
)
BACKLOGS = Table(
    "stream_backlogs",
    {"service": "string", "newest": "timestamp"},
    ("service",),
    time=None,
    starts_empty=True,
)
USAGE_CLOCK = Table(
    "usage_alerts_last_tick", {"tick": "timestamp"}, ("tick",), time=None
)

FEED_BATCHES = Table(
    "feed_batches",
    {
        "feed": "string",
        "batch_no": "bigint",
        "started_at": "timestamp",
        "duration_ms": "bigint",
        "polls": "bigint",
        "failed_polls": "bigint",
        "newest_poll": "timestamp",
    },
    key=("feed", "batch_no"),
    time="started_at",
)
FEED_FAILURES = Table(
    "feed_failures",
    {"feed": "string", "failed_at": "timestamp", "error": "string"},
    ("feed", "failed_at"),
    "failed_at",
)

ALL = tuple(value for value in list(globals().values()) if isinstance(value, Table))
