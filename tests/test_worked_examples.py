"""Report tests on small synthetic datasets with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from hoistway.catalog import JOBS
from hoistway.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK
from hoistway.storage import tables
from tests.building import (
    Snapshot,
    at,
    make_event,
    make_fact,
    make_fault,
    lift,
    make_poll,
    collect_sorted_rows,
    make_sensor,
    weather,
)

# Daylight saving time starts in Europe/Berlin during the night between these two days.
SATURDAY = date(2025, 3, 29)
SUNDAY = date(2025, 3, 30)
TEN, ELEVEN, LATE, NEXT_TEN = (
    at(f"2025-03-{time}") for time in ("29 10:00", "29 11:00", "29 23:30", "30 10:00")
)
NOON = at("2025-03-29 12:00")
ALMOST_ELEVEN = ELEVEN - MICROSECOND
A, B, C = (1, "A"), (2, "B"), (3, "C")


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> str:
    """Build a snapshot where lifts A and B share a weather station, C has none, and lift 9 is unregistered."""
    snapshot = Snapshot(tmp_path_factory.mktemp("worked"))
    snapshot.add(
        tables.LIFTS, lift(*A, site="Depot"), lift(*B), lift(*C, station_id=None)
    )
    snapshot.add(
        tables.SENSORS,
        make_sensor(1, 1, is_active=False),
        make_sensor(2, 1, sensor_type="mqtt"),
        make_sensor(3, 9, sensor_type="x"),
    )
    snapshot.add(
        tables.EVENTS,
        make_event(1, TEN, 0, sensor_id=1, quality_flag=2),
        make_event(
            1, ALMOST_ELEVEN, 3, event_source="api", sensor_id=2, quality_flag=2
        ),
        make_event(1, ELEVEN, 100, event_source="api ", quality_flag=2),
        make_event(1, NEXT_TEN, 0),
        make_event(3, TEN, 101, event_source="api", sensor_id=1, quality_flag=2),
        make_event(9, TEN, 1, event_source="api", sensor_id=7, quality_flag=4),
    )
    snapshot.add(
        tables.FAULTS,
        *[make_fault(1, TEN, floor_no=-1)] * 2,
        *[make_fault(2, TEN, category="DRIVE")] * 2,
        make_fault(1, TEN, category="", event_type="error", floor_no=-1),
        make_fault(1, LATE, category=None, floor_no=2),
        make_fault(3, NEXT_TEN, category="SAFETY_CIRCUIT", event_type="EVENT"),
        make_fault(9, NEXT_TEN),
    )
    snapshot.add(
        tables.DOOR_STATS,
        *[
            make_fact(
                1,
                TEN,
                door="DOOR_A",
                avg_opening_ms=1000,
                reversing_count=1,
                cycles_count=10,
            )
        ]
        * 2,
        make_fact(
            1,
            TEN,
            door="DOOR_B",
            avg_opening_ms=4000,
            avg_closing_ms=500,
            cycles_count=1,
        ),
        make_fact(1, TEN, door="door_a", avg_opening_ms=9, reversing_count=99),
        make_fact(1, LATE, door="DOOR_C", reversing_count=5),
        make_fact(2, TEN, door="DOOR_A", avg_opening_ms=6000, reversing_count=0),
        make_fact(9, TEN, door="DOOR_A", reversing_count=99),
    )
    snapshot.add(
        tables.HOURLY_STATS,
        make_fact(
            1,
            TEN,
            counts={"motor_start_up": 2, "motor_start_down": 3},
            durations={"idle_ms": 100},
        ),
        make_fact(1, ELEVEN, counts={"motor_start_up": 7, "total_distance_mm": 1500}),
        make_fact(2, TEN, durations={"idle_ms": 201}),
    )
    snapshot.add(
        tables.AVAILABILITY,
        make_fact(
            1, TEN, availability_pct=97.25, operating_category="SERVICE", is_online=True
        ),
        make_fact(1, TEN, availability_pct=97.25, operating_category="NORMAL"),
        make_fact(1, TEN, operating_category="FAULT", is_online=True),
        make_fact(2, TEN, availability_pct=50.0),
        make_fact(2, NEXT_TEN + 59 * SECOND, is_online=True),
    )
    snapshot.add(
        tables.DAILY_WEATHER,
        weather("S1", NOON, temperature_avg=10.0, precipitation=0.0, sunshine_min=30),
        weather("S1", NOON + DAY, temperature_avg=-0.5),
        weather("S2", "2024-03-28 12:00", temperature_avg=61.0, precipitation=3.0),
        weather("S2", NOON, temperature_avg=60.0),
    )
    statuses = [200, 401, None, 429, 302, 503, 299, 404]
    durations = [0.1, 0.5, 10.0, 12.0, 31.0, None, None, None]
    floor_polls = [
        make_poll(
            i,
            "floor",
            None,
            TEN + i // 2 * MINUTE,
            http_status=status,
            duration_s=duration,
            source_name="A",
        )
        for i, (status, duration) in enumerate(zip(statuses, durations, strict=True))
    ]
    feeds = ["faults", "doors"] * 2 + ["faults"] + ["weather"] * 4
    failed_polls = (
        make_poll(10 + i, feed, None, TEN + i * DAY, http_status=500, source_name="A")
        for i, feed in enumerate(feeds)
    )
    snapshot.add(tables.POLLS, *floor_polls, floor_polls[1], *failed_polls)
    return snapshot.folder


def expected_rows_with_weather(
    saturday_values: tuple, sunday_values: tuple
) -> list[tuple]:
    nulls = (None,) * len(saturday_values)
    return [
        ("S1", SATURDAY, *saturday_values, 10.0, 0.0),
        ("S1", SUNDAY, *sunday_values, -0.5, None),
        ("S2", date(2024, 3, 28), *nulls, 61.0, 3.0),
        ("S2", SATURDAY, *nulls, 60.0, None),
    ]


def trips(elevator_id, start_ts, count):
    return [make_event(elevator_id, start_ts + i * SECOND) for i in range(count)]


def test_weather_band_boundaries_and_half_up_rounding(spark, snapshot):
    temperatures = [-0.1, 0.0, 5.0, 10.0, 15.0, 20.0, 25.0, 25.0, 25.0, 85.0]
    precipitation = [0.0, -1.0, 0.9, 1.0, 5.0, 19.9, 20.0, 20.0, 20.0, 99.0]
    days = [NOON - days_ago * DAY for days_ago in range(10)]
    snapshot.add(tables.LIFTS, lift(*A))
    snapshot.add(
        tables.EVENTS,
        *(make_event(1, day) for day in days),
        make_event(1, days[-1] + HOUR),
    )
    observations = zip(days, temperatures, precipitation, strict=True)
    snapshot.add(
        tables.DAILY_WEATHER,
        *(
            weather("S1", d, temperature_avg=t, precipitation=p)
            for d, t, p in observations
        ),
    )
    by_temperature, by_precipitation = (
        collect_sorted_rows(JOBS[f"trips_by_{metric}"](spark, snapshot.folder))
        for metric in ("temperature", "precipitation")
    )
    assert by_temperature == [
        *((*A, band, 1.0, 1) for band in range(1, 7)),
        (*A, 7, 1.3, 4),
    ]
    assert by_precipitation == [
        (*A, 1, 1.0, 1),
        (*A, 2, 1.0, 2),
        (*A, 3, 1.0, 1),
        (*A, 4, 1.0, 2),
        (*A, 5, 1.3, 4),
    ]


def test_blend_weather_prefers_hourly_over_observed_and_fills_horizon_with_climate(
    spark, snapshot
):
    observed = {
        "2024-04-06": (1.0, None),
        "2023-04-07": (2.0, 4.0),
        "2025-04-03": (7.0, 1.0),
        "2025-04-04": (8.0, 2.0),
    }
    observed |= {"2025-04-05": (None, None), "2025-04-18": (9.0, 9.0)}
    daily_rows = (
        weather("S1", f"{day} 12:00", temperature_avg=t, precipitation=p)
        for day, (t, p) in observed.items()
    )
    snapshot.add(tables.DAILY_WEATHER, *daily_rows)
    hourly_readings = [("S1", 0, 1.0), ("S1", 1, 1.0), ("S1", 23, 2.0), ("S2", 5, 3.0)]
    snapshot.add(
        tables.HOURLY_WEATHER,
        *(
            weather(s, f"2025-04-04 {h:02}:00", temperature=t)
            for s, h, t in hourly_readings
        ),
    )
    assert collect_sorted_rows(JOBS["blend_weather"](spark, snapshot.folder)) == [
        ("S1", date(2023, 4, 7), 2.0, 4.0, "observed"),
        ("S1", date(2024, 4, 6), 1.0, None, "observed"),
        ("S1", date(2025, 4, 3), 7.0, 1.0, "observed"),
        ("S1", date(2025, 4, 4), 1.333333, None, "hourly"),
        ("S1", date(2025, 4, 5), None, None, "observed"),
        ("S1", date(2025, 4, 6), 7.0, 1.0, "climate"),
        ("S1", date(2025, 4, 7), 1.5, 4.0, "climate"),
        *(("S1", date(2025, 4, day), 7.0, 1.0, "climate") for day in range(8, 18)),
        ("S2", date(2025, 4, 4), 3.0, None, "hourly"),
    ]


def test_door_time_series_supports_short_labels(spark, snapshot):
    snapshot.add(tables.LIFTS, lift(1, "Lastenlift Nord"))
    snapshot.add(tables.DOOR_STATS, make_fact(1, TEN, door="DOOR_A"))
    assert collect_sorted_rows(
        JOBS["door_time_series"](spark, snapshot.folder, short_labels=True),
        "short_label",
    ) == ["Cargo"]


def test_dead_letter_triage_suggests_remedy_per_unresolved_name(spark, snapshot):
    names = ['"Süd"', '"S\\u00fcd"', '" SÜD "', '"nord"', '"West"', "7", '"cut off']
    payloads = [f'{{"elevator_name": {name}, "floor": 1}}' for name in names]
    dead_letters = [
        {"letter_id": i, "attempted_at": TEN, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    snapshot.add(tables.LIFTS, lift(1, "Süd"), lift(2, "Nord"), lift(3, "NORD"))
    snapshot.add(
        tables.INHERITED_DEAD_LETTERS,
        *dead_letters,
        {**dead_letters[0], "letter_id": 99, "resolved_at": ELEVEN},
    )
    triaged_df = JOBS["dead_letter_triage"](spark, snapshot.folder)
    assert collect_sorted_rows(
        triaged_df, "elevator_name", "open_letters", "remedy", "suggested_name"
    ) == [
        (None, 2, "discard", None),
        (" SÜD ", 1, "rename", "Süd"),
        ("Süd", 2, "replay", None),
        ("West", 1, "register", None),
        ("nord", 1, "register", None),
    ]
