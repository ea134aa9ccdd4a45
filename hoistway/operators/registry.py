"""Lookups, filters, metadata backfill and repair reporting for the lift and sensor registry."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_variant_get, when

from hoistway.functions import json_values, labels
from hoistway.functions.numeric import parse_number
from hoistway.operators.filtering import filter_not_null
from hoistway.operators.joins import salted_join

CSV_SENSOR_TYPE = "csv_import"
DEFAULT_MAX_FLOOR = 10


def get_csv_sensors(sensors: DataFrame) -> DataFrame:
    """Return the lowest CSV import sensor id for each lift, including inactive sensors."""
    csv_sensors = sensors.filter(col("sensor_type") == CSV_SENSOR_TYPE)
    return csv_sensors.groupBy("elevator_id").agg(
        F.min("sensor_id").alias("csv_sensor_id")
    )


def get_import_info(lifts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the lift attributes needed for a file import: id, name, top floor and CSV sensor id, if any."""
    lift_info = lifts.select("elevator_id", "elevator_name", "max_floor")
    return lift_info.join(get_csv_sensors(sensors), "elevator_id", "left")


def resolve_lift_ids(
    records: DataFrame, lifts: DataFrame, how: str = "inner", spread_by: str = "poll_id"
) -> DataFrame:
    """Add ``elevator_id`` by exact match on ``elevator_name``. A ``left`` join keeps unmatched records."""
    return salted_join(
        records,
        lifts.select("elevator_name", "elevator_id"),
        "elevator_name",
        spread_by,
        how,
    )


def filter_by_bounding_box(
    lifts: DataFrame, lat_range: tuple[float, float], lon_range: tuple[float, float]
) -> DataFrame:
    """Return the lifts within the bounding box (inclusive). Coordinates in ``meta`` may be numbers or strings."""

    def parse_coordinate(name: str) -> Column:
        return parse_number(try_variant_get("meta", f"$.{name}", "string")).alias(name)

    locations = filter_not_null(
        lifts.withColumn("meta", json_values.parse("meta")), "meta"
    ).select(
        "elevator_id",
        "elevator_name",
        json_values.cast_variant(
            json_values.member("meta", "building"), "string"
        ).alias("building"),
        parse_coordinate("lat"),
        parse_coordinate("lon"),
    )
    return filter_not_null(locations, "lat", "lon").filter(
        col("lat").between(*lat_range) & col("lon").between(*lon_range)
    )


def backfill_metadata(
    lifts: DataFrame, rules: Sequence[tuple[str, Mapping[str, object]]]
) -> DataFrame:
    """Backfill empty ``meta`` from the first rule whose substring appears in the lift's name.

    ``rule_no`` is the 1-based index of the applied rule, or null for unchanged rows.
    """
    name = col("elevator_name")
    is_empty = col("meta").rlike(r"^\s*\{\s*\}\s*\z")
    rule_no = labels.first_match(
        name, ((substring, index) for index, (substring, _) in enumerate(rules, 1))
    )
    rule_meta = labels.first_match(
        name,
        (
            (substring, json.dumps(meta, ensure_ascii=False))
            for substring, meta in rules
        ),
    )
    return lifts.withColumns(
        {
            "rule_no": when(is_empty, rule_no).cast("int"),
            "meta": coalesce(when(is_empty, rule_meta), "meta"),
        }
    )


def repair_report(repaired: DataFrame, sensors: DataFrame) -> DataFrame:
    """Format the result of ``repair`` with separate old and new id columns and the sensor count per deleted lift."""
    sensor_counts = sensors.groupBy("elevator_id").agg(count("*").alias("sensors"))
    outcome = col("outcome")
    return repaired.join(sensor_counts, "elevator_id", "left").select(
        "elevator_name",
        "outcome",
        when(outcome != "inserted", col("elevator_id")).alias("stored_id"),
        when(outcome == "inserted", col("elevator_id")).alias("new_id"),
        "site",
        "max_floor",
        coalesce(when(outcome == "deleted", col("sensors")), lit(0)).alias(
            "sensors_removed"
        ),
    )
