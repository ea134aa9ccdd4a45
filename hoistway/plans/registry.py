"""Reports and maintenance jobs for the lift and sensor registry."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistway.functions import clock, json_values
from hoistway.operators import registry
from hoistway.plans.defaults import (
    AS_OF,
    HOME_LAT,
    HOME_LON,
    LABEL_RULES,
    METADATA_RULES,
)
from hoistway.sources.dataset import Dataset
from hoistway.storage.folders import stage
from hoistway.storage.store import Store
from hoistway.storage.tables import IMPORT_FILES, LIFTS, SENSORS


def lifts_in_bbox(
    spark: SparkSession,
    data_dir: str,
    lat: tuple[float, float] = HOME_LAT,
    lon: tuple[float, float] = HOME_LON,
) -> DataFrame:
    """Return the lifts whose metadata coordinates fall within a latitude/longitude bounding box."""
    return registry.filter_by_bounding_box(Dataset(spark, data_dir).lifts, lat, lon)


def backfill_lift_metadata(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Sequence[tuple[str, Mapping[str, object]]] = METADATA_RULES,
) -> DataFrame:
    """Backfill missing metadata from the first rule that matches each lift's name, and return all lifts."""
    store = Store(spark, store_dir, data_dir)
    lifts = stage(registry.backfill_metadata(store.read(LIFTS), rules))
    store.overwrite(LIFTS, lifts)
    building = json_values.get_string("meta", "building").alias("building")
    return lifts.select("elevator_id", "elevator_name", "rule_no", building, "meta")
