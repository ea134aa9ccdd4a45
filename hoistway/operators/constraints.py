"""Data quality constraints for stored rows: ranges, allowed values and foreign keys."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)

from hoistway.operators.events import INVALID, RAW
from hoistway.storage.folders import stage
from hoistway.storage.tables import DAILY_WEATHER, EVENTS, SENSORS

# Allowed values. Ranges are inclusive; temperatures are in °C.
LOWEST_FLOOR, HIGHEST_FLOOR = 0, 100
LOWEST_TEMPERATURE, HIGHEST_TEMPERATURE = -50, 60
EVENT_SOURCES = ("csv", "api", "manual", "correction")
SENSOR_TYPES = ("csv_import", "rest_api", "mqtt", "modbus", "manual")

RULES = {
    EVENTS.name: (
        "floor_range",
        "flag_range",
        "source_valid",
        "lift_known",
        "sensor_known",
    ),
    SENSORS.name: ("type_valid", "lift_known"),
    DAILY_WEATHER.name: ("temp_range",),
}


def floor_in_range(floor_col: str = "floor_no") -> Column:
    return col(floor_col).between(LOWEST_FLOOR, HIGHEST_FLOOR)


def temperature_in_range() -> Column:
    temperature = col("temperature_avg")
    return temperature.isNull() | temperature.between(
        LOWEST_TEMPERATURE, HIGHEST_TEMPERATURE
    )


def check_events(events: DataFrame, lifts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the constraints that each event violates.

    Foreign keys are validated on distinct (lift, sensor) pairs. Only orphaned pairs are joined back, and as
    there are usually few of them, the events need no shuffle regardless of the registry's size.
    """
    join_key = struct("elevator_id", "sensor_id")
    key_pairs = events.select("elevator_id", "sensor_id").distinct()
    flagged_keys = _flag_key_exists(
        _flag_key_exists(key_pairs, lifts, "elevator_id", "has_lift"),
        sensors,
        "sensor_id",
        "has_sensor",
    )
    orphaned_keys = stage(
        flagged_keys.select(
            join_key.alias("pair"),
            isnull("has_lift").alias("unknown_lift"),
            (isnotnull("sensor_id") & isnull("has_sensor")).alias("unknown_sensor"),
        ).filter("unknown_lift OR unknown_sensor")
    )
    failures = {
        "floor_range": ~floor_in_range(),
        "flag_range": ~col("quality_flag").between(RAW, INVALID),
        "source_valid": ~col("event_source").isin(*EVENT_SOURCES),
    }
    # Short-circuit: Spark eliminates a join with an empty side only after the shuffle, and then no longer splits
    # the skewed partition of a high-volume lift.
    if orphaned_keys.isEmpty():
        return events.select("*", _violated_rules(failures))
    failures |= {
        "lift_known": col("unknown_lift"),
        "sensor_known": col("unknown_sensor"),
    }
    return events.join(orphaned_keys, join_key == col("pair"), "left").select(
        *events.columns, _violated_rules(failures)
    )


def check_sensors(sensors: DataFrame, lifts: DataFrame) -> DataFrame:
    failures = {
        "type_valid": ~col("sensor_type").isin(*SENSOR_TYPES),
        "lift_known": isnull("has_lift"),
    }
    return _flag_key_exists(sensors, lifts, "elevator_id", "has_lift").select(
        *sensors.columns, _violated_rules(failures)
    )


def check_weather(observations: DataFrame) -> DataFrame:
    return observations.select(
        "*", _violated_rules({"temp_range": ~temperature_in_range()})
    )


def violations(
    events: DataFrame, sensors: DataFrame, lifts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return one row per stored record and violated constraint."""

    def explode_violations(
        checked_df: DataFrame, table_name: str, id_col: str, ts_col: str
    ) -> DataFrame:
        return checked_df.select(
            lit(table_name).alias("table_name"),
            col(id_col).cast("string").alias("row_id"),
            col(ts_col).alias("ts"),
            explode("broken_rules").alias("rule_name"),
        )

    return (
        explode_violations(
            check_events(events, lifts, sensors), EVENTS.name, "elevator_id", "ts"
        )
        .unionByName(
            explode_violations(
                check_sensors(sensors, lifts),
                SENSORS.name,
                "sensor_id",
                "registered_at",
            )
        )
        .unionByName(
            explode_violations(
                check_weather(observations), DAILY_WEATHER.name, "station_id", "ts"
            )
        )
    )


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Count the ``violations`` of each constraint, including zero counts."""
    counts = (
        struct(
            lit(table).alias("table_name"),
            lit(rule).alias("rule_name"),
            count_if((col("table_name") == table) & (col("rule_name") == rule)).alias(
                "violations"
            ),
        )
        for table, rules in RULES.items()
        for rule in rules
    )
    return violations_df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _flag_key_exists(
    df: DataFrame, registry: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    return df.join(
        registry.select(join_key, lit(True).alias(flag_col)), join_key, "left"
    )


def _violated_rules(failures: Mapping[str, Column]) -> Column:
    """Return the names of the violated rules, or null if there are none, to avoid building arrays for valid rows."""
    rule_names = concat_ws(
        ",", *(when(condition, name) for name, condition in failures.items())
    )
    return when(reduce(operator.or_, failures.values()), split(rule_names, ",")).alias(
        "broken_rules"
    )
