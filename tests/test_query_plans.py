"""Tests for the physical plan properties that determine job scalability."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, rand, timestamp_seconds, when

from hoistway import catalog
from hoistway.operators import events, maintenance
from hoistway.plans import dashboards, feed_health, registry, usage
from hoistway.sources.dataset import Scope
from tests.awkward_fleet import NAMES


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_time_filters(spark, awkward_fleet, plan_of):
    plan = plan_of(usage.recommended_floor(spark, awkward_fleet.folder))
    assert (
        "ReadSchema: struct<elevator_id:bigint,ts:timestamp,floor_no:smallint>" in plan
    )
    assert "body" not in plan_of(
        feed_health.source_outages(spark, awkward_fleet.folder)
    )
    plan = plan_of(dashboards.maintenance_dashboard_tiles(spark, awkward_fleet.folder))
    assert (
        "counts:struct<total_distance_mm:bigint>" in plan
        and plan.count("GreaterThanOrEqual(ts,") == 2
    )


@pytest.mark.parametrize(
    "report",
    [
        feed_health.floor_poll_report,
        usage.events_with_attributes,
        registry.lifts_in_bbox,
    ],
)
def test_json_is_parsed_once(spark, awkward_fleet, plan_of, report):
    operators = [
        line
        for line in plan_of(report(spark, awkward_fleet.folder)).splitlines()
        if "FileScan" not in line
    ]
    assert "".join(operators).count("from_json(") == 1


def test_row_level_joins_split_skewed_partitions(spark, plan_of, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        when(rand(1) < 1 / 3, 0).otherwise(floor(rand(2) * 3000)).alias("elevator_id"),
        timestamp_seconds("id").alias("ts"),
        rand(3).alias("availability_pct"),
        lit("csv").alias("event_source"),
        lit(None).cast("bigint").alias("sensor_id"),
    )
    lifts_df = spark.range(3000).selectExpr(
        "id AS elevator_id", "string(id) AS elevator_name"
    )
    sensors_df = spark.range(6000).selectExpr(
        "id AS sensor_id", "id div 2 AS elevator_id", "'csv_import' AS sensor_type"
    )
    for joined_df in (
        maintenance.availability_series(skewed_df, lifts_df),
        events.backfill_csv_sensor_ids(skewed_df, sensors_df),
    ):
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_lift_filter_is_pushed_down_to_fact_scan(spark, awkward_fleet, plan_of):
    assert "EqualTo(elevator_id,2)" in plan_of(
        usage.floor_frequency(spark, awkward_fleet.folder, Scope([NAMES[2]]))
    )
