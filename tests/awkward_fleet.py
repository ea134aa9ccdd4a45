"""Generate a small random fleet dataset with many edge cases.

It covers unregistered lifts, ties, duplicates, nulls, multiple observations per day, a DST transition, and polls with
wrongly typed or malformed bodies. All data, including the corrupted text, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from hoistway.functions.clock import DAY, HOUR, MICROSECOND, MINUTE
from hoistway.plans.defaults import AS_OF
from hoistway.storage import tables
from tests.building import (
    Snapshot,
    correction,
    make_event,
    make_fact,
    make_fault,
    make_import_file,
    lift,
    make_poll,
    make_sensor,
    weather,
)

NAMES = {
    1: "Lastenlift Süd",
    2: "Expresslift Foyer",
    3: "Lift S?d",
    4: "lift süd",
    5: "Ærø Süd",
    6: "Idle",
}
ACTIVE_LIFTS = (1, 1, 1, 2, 3, 4, 5, 99)
NOON = AS_OF.replace(hour=12)
_ABSENT = object()


def build_edge_case_fleet(snapshot: Snapshot, seed: int = 7) -> Snapshot:
    random = Random(seed)
    for populate in (
        _add_registry,
        _add_events,
        _add_controller_facts,
        _add_weather,
        _add_polls,
        _add_floor_files,
        _add_forecasts,
    ):
        populate(snapshot, random)
    return snapshot


def _random_timestamp(
    random: Random, days: int, step: timedelta = 10 * MINUTE
) -> datetime:
    """Return a recent timestamp that often falls on, or one microsecond from, a window boundary."""
    return (
        AS_OF
        - random.randint(-3, days * DAY // step) * step
        + random.choice([0, 0, 0, -1, 1]) * MICROSECOND
    )


def _add_registry(snapshot: Snapshot, _: Random) -> None:
    snapshot.add(
        tables.LIFTS,
        lift(1, NAMES[1], site="Depot", meta=" { } "),
        lift(
            2,
            NAMES[2],
            meta='{"lat": "49.3", "lon": 9.1, "building": "Hall"}',
            max_floor=2,
        ),
        lift(
            3,
            NAMES[3],
            meta='{"lat": 49.1, "lon": 9.2, "building": 7}',
            station_id="S2",
        ),
        lift(4, NAMES[4], meta='{"lat": 49.1, "lon": 9.2', station_id=None),
        lift(5, NAMES[5], station_id="closed"),
        lift(6, NAMES[6], meta='{"lat": "NaN", "lon": [9.2]}', station_id="s1"),
    )
    snapshot.add(
        tables.SENSORS,
        make_sensor(12, 1, is_active=False),
        make_sensor(
            11, 1, sensor_name=f"CSV {NAMES[1]}", meta='{"filename": "one.csv"}'
        ),
        make_sensor(
            13, 2, sensor_name=f"CSV {NAMES[2]}", sensor_type="mqtt", meta="not JSON"
        ),
        make_sensor(14, 3),
        make_sensor(15, 3, sensor_type="MQTT"),
        make_sensor(16, 99),
    )


def _add_events(snapshot: Snapshot, random: Random) -> None:
    attrs = [
        "{}",
        '{"direction":"up"}',
        '{"direction": "\\u0075p"}',
        '{"direction": ["up"]}',
        '{"direction": "up"',
        "[]",
    ]
    keys = sorted(
        {
            (
                random.choice(ACTIVE_LIFTS),
                _random_timestamp(random, random.choice([2, 60, 60, 60, 400])),
            )
            for _ in range(2500)
        }
    )
    random.shuffle(keys)
    events = [
        make_event(
            *key,
            random.choice([0, 1, 1, 2, 3, 100, 101, -1]),
            event_source=random.choice(
                ["csv", "csv", "api", "api", "manual", "correction", "CSV", "api "]
            ),
            sensor_id=random.choice([None, None, 11, 13, 14, 77]),
            attrs=random.choice(attrs),
            quality_flag=random.choice([0, 1, 1, 2, 2, 3, 4]),
        )
        for key in keys
    ]
    snapshot.add(tables.EVENTS, *events)
    target_keys = [*keys[:15], (1, AS_OF + 9 * DAY), (6, keys[0][1])]
    corrections = (
        correction(
            correction_id,
            *random.choice(target_keys),
            random.choice([0, 1, 5, 100, 101, -1]),
            AS_OF - random.randint(0, 1) * DAY,
        )
        for correction_id in random.sample(range(1000), 45)
    )
    snapshot.add(tables.CORRECTIONS, *corrections)


def _add_controller_facts(snapshot: Snapshot, random: Random) -> None:
    def make_key() -> tuple[int, datetime]:
        recent_ts = AS_OF - random.randint(0, 30) * 5 * MINUTE
        return random.choice(ACTIVE_LIFTS), random.choice(
            [recent_ts, *(_random_timestamp(random, days) for days in (2, 9, 100))]
        )

    def choose_or_null(*values):
        return random.choice([None, *values, *values])

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + random.sample(rows, len(rows) // 10)

    faults = [
        make_fault(
            *make_key(),
            api_event_id=choose_or_null("1", "2", "a"),
            event_type=choose_or_null("ERROR", "ERROR", "ERROR", "EVENT", "error"),
            category=choose_or_null(
                "DOOR", "DRIVE", "SAFETY_CIRCUIT", "SYSTEM", "door", ""
            ),
            floor_no=choose_or_null(-1, 0, 2),
            e4_id=choose_or_null("E1", "E2"),
        )
        for _ in range(500)
    ]
    availability = [
        make_fact(
            *make_key(),
            availability_pct=choose_or_null(80.0, 94.75, 95.0, 95.25, 98.25, 100.0),
            operating_category=choose_or_null("NORMAL", "FAULT"),
            is_online=choose_or_null(True, False),
        )
        for _ in range(500)
    ]
    door_stats = [
        make_fact(
            *make_key(),
            door=choose_or_null("DOOR_A", "DOOR_B", "DOOR_C", "door_a"),
            floor_no=choose_or_null(0, 1),
            avg_opening_ms=choose_or_null(2999, 3000, 5000),
            avg_closing_ms=choose_or_null(4999, 5000),
            reversing_count=choose_or_null(0, 1, 2),
            cycles_count=choose_or_null(7, 2**31 - 1),
            photocell_activations=choose_or_null(1, 9),
        )
        for _ in range(400)
    ]
    hourly_stats = [
        make_fact(
            *key,
            counts=choose_or_null(
                {
                    name: choose_or_null(0, 3, 2**31 - 1)
                    for name in tables.COUNT_MEASURES
                }
            ),
            durations=choose_or_null(
                {name: choose_or_null(1, 60_000) for name in tables.DURATION_MEASURES}
            ),
        )
        for key in sorted({make_key() for _ in range(150)})
    ]
    snapshot.add(tables.FAULTS, *with_duplicates(faults))
    snapshot.add(tables.AVAILABILITY, *with_duplicates(availability))
    snapshot.add(tables.DOOR_STATS, *with_duplicates(door_stats))
    snapshot.add(tables.HOURLY_STATS, *hourly_stats)


def _add_weather(snapshot: Snapshot, random: Random) -> None:
    daily_keys = [
        (station, NOON - days_ago * DAY)
        for station in ("S1", "S2")
        for days_ago in [*range(-3, 50), *range(355, 362)]
    ]
    late_evening_keys = [
        (station, ts + 10 * HOUR + 30 * MINUTE)
        for station, ts in random.sample(daily_keys, 25)
    ]
    observations = (
        weather(
            station,
            ts,
            temperature_min=random.choice([None, -3.5]),
            temperature_avg=random.choice(
                [None, -0.5, 0.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 85.0]
            ),
            precipitation=(
                random.choice([None, 0.0, 0.5, 1.0, 5.0, 20.0])
                if station == "S1"
                else 0.0
            ),
            icon=random.choice([None, 4]),
            weather_source=random.choice([None, "dwd_daily", "dwd_opendata"]),
        )
        for station, ts in [
            *random.sample(daily_keys, 100),
            *late_evening_keys,
            ("closed", NOON - 1200 * DAY),
        ]
    )
    snapshot.add(tables.DAILY_WEATHER, *observations)
    hourly_keys = sorted(
        {
            (random.choice(["S1", "S3"]), AS_OF + random.randint(-150, 400) * HOUR)
            for _ in range(40)
        }
    )
    forecasts = (
        weather(
            *key,
            temperature=random.choice([None, 1.5, 8.0]),
            precipitation=random.choice([None, 0.25]),
        )
        for key in hourly_keys
    )
    snapshot.add(tables.HOURLY_WEATHER, *forecasts)


def _add_polls(snapshot: Snapshot, random: Random) -> None:
    def fuzz_fields(**values) -> dict:
        """Return ``values`` with some fields randomly dropped, set to null or given the wrong type."""
        fuzzed = {
            k: random.choice([v] * 14 + [_ABSENT, None, "x", [1], {"a": 1}])
            for k, v in values.items()
        }
        return {name: value for name, value in fuzzed.items() if value is not _ABSENT}

    def make_number() -> object:
        return random.choice([0, 1, 7, 7, 2500, 2500, 2**31, 1.5, "3", True])

    def make_timestamp_str() -> str:
        ts = AS_OF - random.randint(0, 6) * 10 * MINUTE
        with_offset = f"{ts + 2 * HOUR:%Y-%m-%dT%H:%M:%S}+02:00"
        naive = f"{ts:%Y-%m-%dT%H:%M:%S}"
        return random.choice(
            [with_offset, f"{naive}Z", f"{naive}.000Z", naive, "2025-02-30T00:00:00Z"]
        )

    def make_array(factory) -> list:
        return [
            random.choice([factory] * 8 + [lambda: 5, lambda: None])()
            for _ in range(random.randint(0, 4))
        ]

    def make_floor_reading() -> dict:
        value = random.choice(
            [0, 1, 2, 100, 101, -1, -0.7, 3.7, "4", " 5 ", "3.7", "EG", True, 2**40]
        )
        name = random.choice([*NAMES.values(), NAMES[1], "New lift", "x" * 600])
        return fuzz_fields(name=name, currentFloor=value, car=fuzz_fields(level=value))

    def make_door_stats() -> dict:
        return fuzz_fields(
            door=random.choice(["DOOR_A", "DOOR_B", None]),
            avg=fuzz_fields(openingTime=make_number(), closingTime=make_number()),
            count=fuzz_fields(reversing=make_number(), cycles=make_number()),
            photocell=fuzz_fields(activations=make_number(), timeSpent=make_number()),
        )

    def make_fault_message() -> dict:
        code = random.choice([0, "0", "", 17, "F"])
        message_id = random.choice([1, "1", "2", None])
        detail = {"text": "Tür", "n": [1, {"a": None}]}
        return fuzz_fields(
            date=make_timestamp_str(),
            id=message_id,
            category="DOOR",
            floor=make_number(),
            posMM=make_number(),
            e4Id=4,
            fstId=code,
            details=detail,
        )

    def make_forecast() -> dict:
        def make_daily_forecast() -> dict:
            date = random.choice(
                [f"{NOON + random.randint(0, 6) * DAY:%Y-%m-%d}"] * 5
                + ["2025-02-30", "05.04.2025"]
            )
            low = random.choice([-15, 0, 21])
            high = random.choice([30, 44, 44, 32767])
            return fuzz_fields(
                dayDate=date,
                temperatureMin=low,
                temperatureMax=high,
                precipitation=make_number(),
                windSpeed=make_number(),
                icon=make_number(),
            )

        start_ms = int((AS_OF - random.randint(0, 3) * HOUR).timestamp() * 1000)
        precipitation = [random.randint(0, 9) for _ in range(random.randint(0, 6))]
        series = fuzz_fields(
            start=start_ms,
            timeStep=1_800_000,
            temperature=[random.randint(-20, 90), None, 55, 60],
            precipitationTotal=precipitation,
        )
        return fuzz_fields(days=make_array(make_daily_forecast), forecast1=series)

    body_factories = {
        "floor": lambda: random.choice(
            [make_floor_reading(), make_array(make_floor_reading)]
        ),
        "availability": lambda: fuzz_fields(
            availability=fuzz_fields(
                percentage=make_number(), availabilityLevel="TARGET"
            ),
            condition=random.choice(["GOOD", 3]),
            running=fuzz_fields(operatingCategory=" normal "),
            connection=fuzz_fields(online=random.choice([True, False, 1, "true"])),
        ),
        "faults": lambda: make_array(make_fault_message),
        "doors": lambda: make_array(
            lambda: fuzz_fields(
                timestamp=make_timestamp_str(),
                floor=make_number(),
                doorsPeriods=fuzz_fields(z=make_door_stats(), DOOR_A=make_door_stats()),
            )
        ),
        "counts": lambda: make_array(
            lambda: fuzz_fields(
                timestamp=make_timestamp_str(),
                count=fuzz_fields(carCalls=make_number()),
                totalDistanceDriven=make_number(),
                avg=fuzz_fields(carLoading=make_number()),
            )
        ),
        "durations": lambda: make_array(
            lambda: fuzz_fields(
                timestamp=make_timestamp_str(),
                time=fuzz_fields(drive=make_number(), esmSleep=make_number()),
            )
        ),
        "weather": lambda: {"S1": make_forecast(), "S3": make_forecast()},
    }
    polls = []
    for poll_id in random.sample(range(10_000), 900):
        feed = random.choice([*body_factories, "floor"])
        source = random.choice(
            ["S1", "S2", "S3"]
            if feed == "weather"
            else [NAMES[1], NAMES[1], NAMES[2], "Flaky"]
        )
        text = json.dumps(body_factories[feed](), indent=random.choice([None, 1]))
        failure_statuses = [None, 302, 404, 503] * (9 if source == "Flaky" else 1)
        overrides = {
            "source_name": source,
            "url": "https://lifts.invalid/controllers/7"
            + random.choice([""] * 9 + ["/", "?a=1"]),
            "name_override": random.choice([None, None, None, "", NAMES[5], "Nobody"]),
            "name_path": random.choice([None, "name"]),
            "floor_path": random.choice(
                [None, "car.level", "car.level", "car.level.deeper"]
            ),
            "http_status": random.choice([200] * 16 + [204] + failure_statuses),
            "duration_s": random.choice([None, 0.1, 0.25, 1.0, 12.0, 31.0]),
        }
        body = random.choice(
            [text] * 25 + [text[:-1], text + " x", "", "null", "<html>", "{}", None]
        )
        polls.append(
            make_poll(
                poll_id,
                feed,
                body,
                AS_OF - random.randint(0, 24) * 5 * MINUTE,
                **overrides,
            )
        )
    snapshot.add(tables.POLLS, *polls, *random.sample(polls, 60))


def _add_floor_files(snapshot: Snapshot, random: Random) -> None:
    def make_csv_lines(template: str) -> str:
        timestamps = (
            random.choice(
                [f"{AS_OF - random.randint(0, 50) * 10 * MINUTE:%Y-%m-%d %H:%M:%S}"] * 9
                + [""]
            )
            for _ in range(60)
        )
        return "".join(
            template.format(ts=ts, floor=random.choice([0, 2, 3, 11, 100, -1, ""]))
            for ts in timestamps
        )

    snapshot.add(
        tables.IMPORT_FILES,
        make_import_file(
            f"{NAMES[1]}.csv",
            "\N{BYTE ORDER MARK}Timestamp;FLOOR\r\n"
            + make_csv_lines("{ts};{floor}\r\n"),
        ),
        make_import_file(
            f"{NAMES[2]}.csv",
            "\n floor ;note; TIMESTAMP\n" + make_csv_lines(" {floor} ;x; {ts}\n\n"),
        ),
        make_import_file(
            f"{NAMES[4]}.csv",
            "Timestamp;FLOOR\n"
            + make_csv_lines("{ts};{floor}\n")
            + "2025-04-01 10:00:00;101",
        ),
        make_import_file(
            f"{NAMES[5]}.csv", "Timestamp;FLOOR\n2025-02-30 10:00:00;-1\n"
        ),
        make_import_file(f"{NAMES[6]}.csv", "Timestamp;FLOOR"),
        make_import_file("New lift.csv", "Timestamp;Etage\n"),
        make_import_file("notes.txt", "nothing to import"),
    )


def _add_forecasts(snapshot: Snapshot, random: Random) -> None:
    series_keys = [
        (name, model)
        for name in (*NAMES.values(), "Former name")
        for model in ("flat", "Flat")
    ]
    rows = (
        {
            "elevator_name": name,
            "model": model,
            "forecast_date": run_ts.date(),
            "ts": run_ts + lead_days * DAY,
        }
        | {
            column: random.choice([None, -1.0, 1.0, 2.5, 9.0])
            for column in ("yhat", "yhat_lower", "yhat_upper")
        }
        for name, model in series_keys
        for run_ts in (NOON - 12 * HOUR - days_ago * DAY for days_ago in (0, 2, 9))
        for lead_days in range(-1, 4)
    )
    snapshot.add(tables.FORECASTS, *rows)
