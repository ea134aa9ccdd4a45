"""Tests for the reports and their optional parameters, using hand-computed expected results."""

from collections import defaultdict
from random import Random

import pytest

from hoistway.functions.clock import DAY, HOUR, MINUTE, SECOND, WEEK
from hoistway.operators.feed_health import detect_outages
from hoistway.plans import dashboards, feed_health, feed_health_sql, usage
from hoistway.plans import weather as weather_reports
from hoistway.plans.defaults import AS_OF
from hoistway.sources.dataset import Dataset, Scope
from hoistway.storage.tables import (
    AVAILABILITY,
    DAILY_WEATHER,
    DOOR_STATS,
    EVENTS,
    FAULTS,
    HOURLY_STATS,
    LIFTS,
    POLLS,
)
from tests.building import (
    at,
    make_event,
    make_fact,
    make_fault,
    lift,
    make_poll,
    collect_sorted_rows,
    weather,
)
from tests.comparing import assert_results_equal, run_sql


def test_recommended_floor_breaks_ties_by_lowest_floor(spark, snapshot):
    snapshot.add(LIFTS, lift(1))
    snapshot.add(
        EVENTS,
        *(
            make_event(1, AS_OF - days_ago * DAY, floor)
            for days_ago, floor in enumerate([5, 2, 5, 2, 9, 0])
        ),
    )
    result = usage.recommended_floor(spark, snapshot.folder)
    assert collect_sorted_rows(
        result, "hour_of_day", "recommended_floor", "occurrences", "confidence_pct"
    ) == [(21, 2, 2, 33.3)]


def test_weekday_average_excludes_days_without_events(spark, snapshot):
    snapshot.add(LIFTS, lift(1))
    sundays = ["2025-03-02 00:00", "2025-03-02 23:59", "2025-03-23 12:00"]
    snapshot.add(EVENTS, *(make_event(1, ts) for ts in [*sundays, "2025-03-03 00:00"]))
    pattern = usage.weekday_pattern(spark, snapshot.folder)
    assert collect_sorted_rows(pattern, "day_of_week", "avg_trips_per_day") == [
        (0, 1.5),
        (1, 1),
    ]


def test_usage_patterns_support_local_time_zone(spark, snapshot):
    snapshot.add(LIFTS, lift(1))
    snapshot.add(
        EVENTS, make_event(1, "2025-03-22 23:30"), make_event(1, "2025-04-05 22:30")
    )
    assert collect_sorted_rows(
        usage.hourly_pattern(spark, snapshot.folder, zone="Europe/Berlin"),
        "hour_of_day",
    ) == [0]
    assert collect_sorted_rows(
        usage.weekday_pattern(spark, snapshot.folder, zone="Europe/Berlin"),
        "day_of_week",
    ) == [0]


def test_scope_filters_by_lift_and_inclusive_time_range(spark, snapshot):
    snapshot.add(LIFTS, lift(1), lift(2))
    hours = [AS_OF + offset * HOUR for offset in range(4)]
    snapshot.add(
        HOURLY_STATS,
        *(make_fact(i, ts, durations={"idle_ms": 1}) for i in (1, 2) for ts in hours),
    )
    result = dashboards.maintenance_series(
        spark, snapshot.folder, Scope(["Lift 2"], hours[1], hours[2])
    )
    assert collect_sorted_rows(
        result.filter("metric = 'idle_ms'"), "elevator_id", "ts"
    ) == [(2, hours[1]), (2, hours[2])]
    assert (
        collect_sorted_rows(
            dashboards.maintenance_series(spark, snapshot.folder, Scope([]))
        )
        == []
    )


def test_lookback_window_includes_start_and_excludes_end(spark, snapshot):
    snapshot.add(LIFTS, lift(1), lift(2))
    snapshot.add(
        EVENTS,
        *(
            make_event(i, AS_OF - hours_ago * HOUR)
            for i in (1, 2)
            for hours_ago in range(4)
        ),
    )
    result = usage.recent_assessed_events(
        spark, snapshot.folder, span=2 * HOUR, lift="Lift 2"
    )
    assert collect_sorted_rows(result, "elevator_id", "ts") == [
        (2, AS_OF - 2 * HOUR),
        (2, AS_OF - HOUR),
    ]


def test_attributes_match_by_type_and_value(spark, snapshot):
    json_payloads = [
        '{"load": 80.0, "open": true, "way": "up"}',
        '{"load": "80", "open": true, "way": "up"}',
        '{"load": 80, "open": 1, "way": "up"}',
        '{"load": 80, "open": true, "inner": {"way": "up"}}',
        '{"way":"\\u0075p","open":true,"load":8e1}',
    ]
    snapshot.add(
        EVENTS,
        *(
            make_event(1, AS_OF - (i + 1) * HOUR, i, attrs=payload)
            for i, payload in enumerate(json_payloads)
        ),
    )
    attribute_filter = {"load": 80, "open": True, "way": "up"}
    assert collect_sorted_rows(
        usage.events_with_attributes(spark, snapshot.folder, attribute_filter),
        "floor_no",
    ) == [0, 4]
    assert collect_sorted_rows(
        usage.events_with_attributes(
            spark, snapshot.folder, attribute_filter, span=HOUR
        ),
        "floor_no",
    ) == [0]


def test_tile_totals_are_weighted_by_row_within_scope(spark, snapshot):
    snapshot.add(LIFTS, lift(1), lift(2), lift(3))
    start = AS_OF - 20 * WEEK
    in_scope = [
        (1, start, "DOOR_A", 1000),
        (2, start, "DOOR_A", 4000),
        (2, start, "DOOR_A", 4000),
    ]
    out_of_scope = [
        (2, start, "DOOR_B", 9000),
        (3, start, "DOOR_A", 9000),
        (1, AS_OF, "DOOR_A", 9000),
    ]
    snapshot.add(
        DOOR_STATS,
        *(
            make_fact(i, ts, door=d, avg_opening_ms=ms, reversing_count=10)
            for i, ts, d, ms in in_scope + out_of_scope
        ),
    )
    categories = [
        (1, "DOOR"),
        (1, "DRIVE"),
        (2, "DRIVE"),
        (2, "SAFETY_CIRCUIT"),
        (3, "DOOR"),
        (3, "DOOR"),
    ]
    snapshot.add(
        FAULTS,
        make_fault(1, AS_OF),
        *(make_fault(i, start, category=category) for i, category in categories),
    )
    snapshot.add(
        AVAILABILITY,
        *(
            make_fact(i, start, availability_pct=pct)
            for i, pct in [(1, 80), (2, 95), (2, 95), (3, 0)]
        ),
    )
    scope = Scope(["Lift 1", "Lift 2"], start, start + DAY, ["DOOR_A"])

    def collect_totals(report):
        return collect_sorted_rows(report(spark, snapshot.folder, scope, total=True))

    assert collect_totals(dashboards.door_dashboard_tiles) == [
        (10, 0, 3000, None, "warning", "ok", "warning", None)
    ]
    assert collect_totals(dashboards.fault_dashboard_tiles) == [
        (1, 4, 1, "DRIVE", "ok", "ok", "warning")
    ]
    assert collect_totals(dashboards.maintenance_dashboard_tiles) == [
        (3, 90.0, 80.0, 95.0, "warning", None)
    ]


def test_pivoted_reversals_are_null_for_missing_cells(spark, snapshot):
    snapshot.add(LIFTS, lift(1, "No. 1"), lift(2, "No. 2"), lift(3))
    reversals = [(1, 0, 2), (1, 0, 3), (2, None, 1), (3, 7, 9)]
    snapshot.add(
        DOOR_STATS,
        *(
            make_fact(i, AS_OF, door="DOOR_A", floor_no=f, reversing_count=n)
            for i, f, n in reversals
        ),
    )
    pivoted_df = dashboards.reversals_by_floor(
        spark, snapshot.folder, Scope(["No. 1", "No. 2"]), wide=True
    )
    assert pivoted_df.columns == ["floor_label", "No. 1", "No. 2"]
    assert sorted(pivoted_df.collect()) == [("0", 5, None), ("?", None, 1)]


def test_correlation_requires_ten_days_and_nonzero_variance(spark, snapshot):
    snapshot.add(LIFTS, lift(1), lift(2))
    days = [at("2025-03-01 12:00") + i * DAY for i in range(10)]
    snapshot.add(
        DAILY_WEATHER,
        *(
            weather("S1", ts, temperature_avg=-i, precipitation=0.1)
            for i, ts in enumerate(days)
        ),
    )
    snapshot.add(
        EVENTS,
        *(
            make_event(1, ts + n * SECOND)
            for i, ts in enumerate(days)
            for n in range(i + 1)
        ),
    )
    snapshot.add(EVENTS, *(make_event(2, ts) for ts in days[:9]))
    assert collect_sorted_rows(
        weather_reports.weather_correlation(spark, snapshot.folder)
    ) == [(1, "Lift 1", -1.0, None, 10)]


@pytest.mark.parametrize("slice_length", [MINUTE, 7 * MINUTE, WEEK])
def test_outage_detection_is_independent_of_slice_length(spark, snapshot, slice_length):
    rng = Random(3)
    polls = (
        make_poll(
            poll_id,
            "floor",
            None,
            AS_OF + rng.randint(0, 200) * 30 * SECOND,
            http_status=rng.choice([200, None, 503, 503]),
        )
        for poll_id in range(400)
    )
    snapshot.add(POLLS, *polls)
    outages_df = detect_outages(
        Dataset(spark, snapshot.folder).polls, slice_length=slice_length
    )
    assert_results_equal(
        outages_df, run_sql(snapshot.folder, feed_health_sql.SOURCE_OUTAGES)
    )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    rng = Random(5)
    polls = [
        make_poll(
            poll_id,
            "floor",
            None,
            AS_OF + rng.choice([0] * 999 + [1]) * HOUR,
            duration_s=rng.expovariate(1),
        )
        for poll_id in range(30_000)
    ]
    snapshot.add(
        POLLS, *polls, *[polls[0]] * 15_000, make_poll(-1, "floor", None, AS_OF)
    )
    durations_by_hour = defaultdict(list)
    for row in polls:
        durations_by_hour[row["fetched_at"]].append(row["duration_s"])
    result = collect_sorted_rows(
        feed_health.poll_latency_quantiles(spark, snapshot.folder)
    )
    assert [row[1] for row in result] == sorted(durations_by_hour)
    for _, hour, count, *quantiles in result:
        assert count == len(durations_by_hour[hour])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                abs(
                    sorted(durations_by_hour[hour]).index(value)
                    + 1
                    - probability * count
                )
                <= 0.001 * count + 1
            )
