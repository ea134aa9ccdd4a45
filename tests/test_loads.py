"""Tests for the output and idempotency of batch poll loads."""

import json
from random import Random

import pytest
from hoistway.functions.clock import DAY, MINUTE
from hoistway.plans import loads
from hoistway.plans.defaults import AS_OF
from hoistway.sources.dataset import Dataset
from hoistway.storage import tables
from hoistway.storage.tables import (
    DAILY_WEATHER,
    DEAD_LETTERS,
    EVENTS,
    HOURLY_STATS,
    IMPORT_FILES,
    LIFTS,
    POLLS,
)
from hoistway.streaming import ingest_sql
from tests.building import at, make_fact, lift, make_poll, collect_sorted_rows, weather
from tests.comparing import assert_results_equal, run_sql

SEVEN_PM_UTC = "2025-04-04T19:00:00Z"


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (loads.load_availability_polls, tables.AVAILABILITY),
        (loads.load_fault_polls, tables.FAULTS),
        (loads.load_door_polls, tables.DOOR_STATS),
    ],
)
def test_load_preserves_existing_rows_and_is_idempotent(
    spark, awkward_fleet, store_dir, load, table
):
    inserted_df = load(spark, awkward_fleet.folder, store_dir)
    assert collect_sorted_rows(load(spark, awkward_fleet.folder, store_dir)) == []
    expected = (
        Dataset(spark, awkward_fleet.folder)
        .read(table)
        .unionByName(inserted_df.select(*table.columns))
    )
    assert_results_equal(Dataset(spark, store_dir).read(table), expected)


def test_fault_code_sets_event_type_to_error(spark, snapshot):
    snapshot.add(LIFTS, lift(1))
    codes = [None, 0, "", "0", 17]
    snapshot.add(
        POLLS,
        make_poll(
            1,
            "faults",
            [
                {"date": SEVEN_PM_UTC, "id": i, "fstId": code}
                for i, code in enumerate(codes)
            ],
        ),
    )
    inserted_df = loads.load_fault_polls(spark, snapshot.folder)
    assert collect_sorted_rows(
        inserted_df, "api_event_id", "event_type", "fst_id", "details"
    ) == [
        ("0", "EVENT", None, "{}"),
        ("1", "EVENT", "0", "{}"),
        ("2", "EVENT", "", "{}"),
        ("3", "ERROR", "0", "{}"),
        ("4", "ERROR", "17", "{}"),
    ]


def test_extreme_timestamps_do_not_fail_load(spark, snapshot, store_dir):
    snapshot.add(LIFTS, lift(1))
    dates = ["0001-01-01T00:00:00+05:00", SEVEN_PM_UTC, "9999-12-31T23:59:59-05:00"]
    snapshot.add(POLLS, make_poll(1, "faults", [{"date": date} for date in dates]))
    assert [
        loads.load_fault_polls(spark, snapshot.folder, store_dir).count()
        for _ in range(2)
    ] == [3, 0]
    assert Dataset(spark, store_dir).faults.count() == 3


def test_per_floor_adds_floor_to_deduplication_key(spark, snapshot, store_dir):
    snapshot.add(LIFTS, lift(1))
    snapshot.add(
        POLLS,
        make_poll(
            1,
            "doors",
            [
                {"timestamp": SEVEN_PM_UTC, "floor": f, "doorsPeriods": {"A": {}}}
                for f in (2, 1)
            ],
        ),
    )
    assert collect_sorted_rows(
        loads.load_door_polls(spark, snapshot.folder, store_dir), "floor_no"
    ) == [2]
    assert collect_sorted_rows(
        loads.load_door_polls(spark, snapshot.folder, store_dir, per_floor=True),
        "floor_no",
    ) == [1]


def test_since_filters_out_older_polls(spark, snapshot):
    snapshot.add(LIFTS, lift(1))
    snapshot.add(
        POLLS,
        make_poll(1, "availability", {}, AS_OF - MINUTE),
        make_poll(2, "availability", {}, AS_OF),
    )
    assert collect_sorted_rows(
        loads.load_availability_polls(spark, snapshot.folder, since=AS_OF), "poll_id"
    ) == [2]


def test_count_and_duration_loads_fill_only_their_own_null_struct(
    spark, snapshot, store_dir
):
    snapshot.add(LIFTS, lift(1))
    eight_pm_utc = "2025-04-04T20:00:00Z"
    snapshot.add(
        HOURLY_STATS,
        make_fact(1, SEVEN_PM_UTC, durations={"idle_ms": 1}),
        make_fact(1, eight_pm_utc, counts={}),
    )
    snapshot.add(
        POLLS,
        make_poll(
            1,
            "counts",
            [
                {"timestamp": ts, "count": {"carCalls": 2}}
                for ts in (SEVEN_PM_UTC, eight_pm_utc)
            ],
        ),
        make_poll(
            2,
            "counts",
            [{"timestamp": SEVEN_PM_UTC, "count": {"carCalls": 3, "parkDrives": 3}}],
        ),
        make_poll(
            3,
            "durations",
            [
                {"timestamp": ts, "time": {"idle": 4}}
                for ts in (SEVEN_PM_UTC, eight_pm_utc)
            ],
        ),
    )
    assert collect_sorted_rows(
        loads.load_count_polls(spark, snapshot.folder, store_dir), "ts"
    ) == [at(SEVEN_PM_UTC)]
    assert collect_sorted_rows(
        loads.load_duration_polls(spark, snapshot.folder, store_dir), "ts"
    ) == [at(eight_pm_utc)]
    assert (
        collect_sorted_rows(loads.load_count_polls(spark, snapshot.folder, store_dir))
        == []
    )
    stats_df = Dataset(spark, store_dir).hourly_stats
    assert collect_sorted_rows(
        stats_df, "ts", "counts.car_calls", "counts.park_drives", "durations.idle_ms"
    ) == [
        (at(SEVEN_PM_UTC), 2, None, 1),
        (at(eight_pm_utc), None, None, 4),
    ]


def test_invalid_daily_weather_is_rejected_and_previous_poll_is_retained(
    spark, snapshot, store_dir
):
    def make_forecast_poll(poll_id, min_temp, max_temp):
        day = {
            "dayDate": "2025-04-05",
            "temperatureMin": min_temp,
            "temperatureMax": max_temp,
        }
        return make_poll(
            poll_id,
            "weather",
            {"S1": {"days": [day]}},
            AS_OF + poll_id * MINUTE,
            source_name="S1",
        )

    snapshot.add(
        DAILY_WEATHER,
        weather("S1", "2025-04-05 12:00", icon=3, weather_source="dwd_opendata"),
    )
    snapshot.add(
        POLLS,
        make_forecast_poll(1, 0, 0),
        make_forecast_poll(2, 10, 15),
        make_forecast_poll(3, 10, 32767),
        make_forecast_poll(3, 10, 32767),
    )
    merged_df = loads.ingest_weather_polls(spark, snapshot.folder, store_dir)
    assert collect_sorted_rows(
        merged_df, "temperature_avg", "icon", "weather_source"
    ) == [(1.2, None, "dwd_opendata")]
    assert collect_sorted_rows(
        Dataset(spark, store_dir).read(tables.REJECTED_WEATHER_DAYS), "poll_id"
    ) == [3]


def test_out_of_range_hourly_timestamps_are_quarantined_once(
    spark, snapshot, store_dir
):
    series = {"start": 3_600_000, "timeStep": 2**62, "temperature": [10, 20, 30]}
    snapshot.add(
        POLLS,
        *[make_poll(1, "weather", {"S1": {"forecast1": series}}, source_name="S1")] * 2,
    )
    for _ in range(2):
        loads.ingest_weather_polls(spark, snapshot.folder, store_dir)
    dataset = Dataset(spark, store_dir)
    assert collect_sorted_rows(dataset.hourly_weather, "ts", "temperature") == [
        (at("1970-01-01 01:00"), 1.0)
    ]
    assert collect_sorted_rows(
        dataset.read(tables.REJECTED_WEATHER_HOURS), "list_index", "step_ms"
    ) == [(1, 2**62), (2, 2**62)]


def test_weather_ingestion_populates_both_tables_and_is_idempotent(
    spark, awkward_fleet, store_dir
):
    first_result = loads.ingest_weather_polls(
        spark, awkward_fleet.folder, store_dir
    ).toArrow()
    assert_results_equal(
        loads.ingest_weather_polls(spark, awkward_fleet.folder, store_dir), first_result
    )
    assert_results_equal(
        Dataset(spark, store_dir).hourly_weather,
        run_sql(awkward_fleet.folder, ingest_sql.STREAM_WEATHER_HOURLY),
    )
