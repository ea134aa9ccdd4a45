"""Query individual floor events and migrate event rows to the current schema."""

import json
import operator
from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    parse_json,
    to_json,
    try_variant_get,
    when,
)

from hoistway.functions import json_values
from hoistway.operators import registry
from hoistway.operators.filtering import filter_not_null
from hoistway.operators.joins import join_aggregate, salted_join, with_lift
from hoistway.operators.ranking import top

# The values of quality_flag.
RAW, VALID, SUSPECT, INVALID = 0, 1, 2, 3

# Default value and data type for each column that an event may be missing.
COLUMN_DEFAULTS = {
    "sensor_id": (None, "bigint"),
    "attrs": ("{}", "string"),
    "quality_flag": (RAW, "smallint"),
}


def api_events(events: DataFrame, lifts: DataFrame) -> DataFrame:
    api_df = events.filter(col("event_source") == "api").select(
        "elevator_id", "ts", "floor_no", "event_source"
    )
    return with_lift(api_df, lifts, "site", spread_by="ts")


def filter_assessed(events: DataFrame) -> DataFrame:
    """Return the events that a quality check has flagged as valid or suspect."""
    assessed = events.filter(col("quality_flag").isin(VALID, SUSPECT))
    return assessed.select("elevator_id", "ts", "floor_no", "quality_flag", "attrs")


def filter_by_attributes(
    events: DataFrame, attributes: Mapping[str, str | float | bool]
) -> DataFrame:
    """Return events whose JSON ``attrs`` match all ``attributes`` at the top level, with a column for each."""
    if not attributes:
        raise ValueError("Name at least one attribute to search for")
    # Pre-filter on the raw string to avoid parsing JSON for most events.
    candidates = filter_not_null(
        events.filter(
            reduce(operator.and_, map(_may_contain_value, attributes.values()))
        ),
        "attrs",
    )
    matches = candidates.filter(
        reduce(operator.and_, starmap(_attribute_equals, attributes.items()))
    )
    return matches.select(
        "elevator_id",
        "ts",
        "floor_no",
        *(lit(v).alias(name) for name, v in attributes.items()),
    )


def get_latest_suspect_events(
    events: DataFrame, sensors: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` latest suspect events from CSV import sensors."""
    csv_sensors = sensors.filter(col("sensor_type") == registry.CSV_SENSOR_TYPE).select(
        "sensor_id"
    )
    suspect_events = salted_join(
        events.filter(col("quality_flag") == SUSPECT),
        csv_sensors,
        "sensor_id",
        "ts",
        "left_semi",
    )
    projected = suspect_events.select(
        "elevator_id", "ts", "floor_no", "sensor_id", "quality_flag"
    )
    return top(projected, [desc("ts"), "elevator_id"], n)


def quality_flag(floor: Column, max_floor: Column) -> Column:
    """Return ``VALID`` if ``floor`` is at most ``max_floor``, otherwise ``SUSPECT``."""
    return when(floor <= max_floor, VALID).otherwise(SUSPECT).cast("smallint")


def with_defaults(events: DataFrame) -> DataFrame:
    """Fill in defaults for the columns that older schemas and the live feed lack, preserving non-null values."""
    defaults = {
        name: lit(value).cast(data_type)
        for name, (value, data_type) in COLUMN_DEFAULTS.items()
    }
    existing_columns = set(events.columns)
    return events.withColumns(
        {
            name: coalesce(name, default) if name in existing_columns else default
            for name, default in defaults.items()
        }
    )


def is_missing_sensor() -> Column:
    return (col("event_source") == "csv") & col("sensor_id").isNull()


def backfill_csv_sensor_ids(events: DataFrame, sensors: DataFrame) -> DataFrame:
    """Backfill null sensor ids of CSV events with the lift's CSV import sensor; ``backfilled`` flags updated rows."""
    backfill_id = when(is_missing_sensor(), col("csv_sensor_id"))
    return (
        join_aggregate(events, registry.get_csv_sensors(sensors), "elevator_id", "left")
        .withColumns(
            {
                "sensor_id": coalesce("sensor_id", backfill_id),
                "backfilled": backfill_id.isNotNull(),
            }
        )
        .drop("csv_sensor_id")
    )


def _may_contain_value(value: str | float | bool) -> Column:
    attrs = col("attrs")
    if not isinstance(value, str | bool):
        return attrs != "{}"
    # The value must appear verbatim unless the JSON contains escape sequences.
    return (attrs != "{}") & (
        attrs.contains(json.dumps(value, ensure_ascii=False)) | attrs.contains("\\")
    )


def _attribute_equals(name: str, value: str | float | bool) -> Column:
    attribute = try_variant_get(json_values.parse("attrs"), f'$["{name}"]', "variant")
    if not isinstance(value, str | bool):
        return json_values.cast_variant(attribute, "double") == value
    return to_json(attribute) == to_json(parse_json(lit(json.dumps(value))))
