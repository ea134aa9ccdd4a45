"""Test helpers and row factories for building small input tables. All names, addresses and readings are synthetic."""

import io
import json
import shutil
import time
import zipfile
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoistway.functions.clock import as_utc
from hoistway.storage import tables
from hoistway.storage.tables import Table

INPUT_TABLES = (
    *(
        tables.LIFTS,
        tables.SENSORS,
        tables.EVENTS,
        tables.FAULTS,
        tables.AVAILABILITY,
        tables.DOOR_STATS,
    ),
    *(
        tables.HOURLY_STATS,
        tables.CORRECTIONS,
        tables.DAILY_WEATHER,
        tables.HOURLY_WEATHER,
    ),
    *(tables.POLLS, tables.IMPORT_FILES),
)


class Snapshot:
    """A directory containing all input tables. Each ``add`` call writes a new Parquet file to a table's directory."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.rows: dict[Table, list[dict]] = defaultdict(list)
        for table in INPUT_TABLES:
            self.add(table)

    def add(self, table: Table, *rows: dict) -> None:
        ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in table.columns.items()
        )
        table_dir = Path(table.path(self.folder))
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(ddl))
        )
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_landing")
        (table_dir / "_landing").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )
        self.rows[table] += rows

    def files(self, table: Table) -> list[Path]:
        return list(Path(table.path(self.folder)).glob("*.parquet"))


def at(ts: str | datetime) -> datetime:
    return as_utc(datetime.fromisoformat(ts) if isinstance(ts, str) else ts)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as scalars if one column is given. Nulls sort first."""
    table = df.select(*columns or df.columns).toArrow()
    rows = sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def track_rows_written(store_dir: str) -> Iterator[Counter]:
    """Yield a counter that, on exit, holds the per-table row counts of the files the block added to the store."""
    existing_files = list_data_files(store_dir)
    counts = Counter()
    yield counts
    for path in list_data_files(store_dir) - existing_files:
        counts[path.relative_to(store_dir).parents[-2].stem] += pq.read_metadata(
            path
        ).num_rows


def list_data_files(store_dir: str, table: str = "*") -> set[Path]:
    return set(
        Path(store_dir.removeprefix("file:")).glob(f"{table}.parquet/*/**/*.parquet")
    )


@contextmanager
def unreadable(paths: Collection[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros, so that any job that reads one of them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def purge_archive(store_dir: str) -> None:
    """Delete a test store's expired chunks, as its owner would to reclaim disk space."""
    shutil.rmtree(Path(store_dir) / "expired", ignore_errors=True)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 240) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)


def stop(*_, **__):
    raise RuntimeError("stopped on purpose")


def lift(elevator_id: int, name: str | None = None, **overrides) -> dict:
    defaults = {
        "elevator_name": name or f"Lift {elevator_id}",
        "max_floor": 10,
        "meta": "{}",
        "station_id": "S1",
    }
    return {"elevator_id": elevator_id, **defaults, **overrides}


def make_sensor(sensor_id: int, elevator_id: int, **overrides) -> dict:
    defaults = {
        "sensor_type": "csv_import",
        "sensor_name": f"Sensor {sensor_id}",
        "meta": "{}",
        "is_active": True,
    }
    return {
        "sensor_id": sensor_id,
        "elevator_id": elevator_id,
        "registered_at": at("2024-01-01"),
        **defaults,
        **overrides,
    }


def make_fact(elevator_id: int, ts: str | datetime, **values) -> dict:
    return {"elevator_id": elevator_id, "ts": at(ts), **values}


def make_event(
    elevator_id: int, ts: str | datetime, floor_no: int = 1, **overrides
) -> dict:
    defaults = {
        "floor_no": floor_no,
        "event_source": "csv",
        "attrs": "{}",
        "quality_flag": 1,
    }
    return make_fact(elevator_id, ts, **{**defaults, **overrides})


def make_fault(elevator_id: int, ts: str | datetime, **overrides) -> dict:
    return make_fact(
        elevator_id,
        ts,
        **{"event_type": "ERROR", "category": "DOOR", "details": "{}", **overrides},
    )


def weather(station_id: str, ts: str | datetime, **values) -> dict:
    return {"station_id": station_id, "ts": at(ts), **values}


def correction(
    correction_id: int,
    elevator_id: int,
    ts: str | datetime,
    new_floor: int,
    corrected_at: str | datetime,
) -> dict:
    target = {
        "elevator_id": elevator_id,
        "original_time": at(ts),
        "old_floor": 0,
        "new_floor": new_floor,
    }
    return {
        "correction_id": correction_id,
        **target,
        "corrected_at": at(corrected_at),
        "corrected_by": "test",
    }


def make_poll(
    poll_id: int,
    feed: str,
    body: object,
    fetched_at: str | datetime = "2025-04-04 20:00",
    **overrides,
) -> dict:
    """Build a raw poll row. ``body`` is serialised to JSON unless it is a string or ``None``."""
    defaults = {
        "source_name": "Lift 1",
        "url": "https://lifts.invalid/controllers/1",
        "http_status": 200,
    }
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "poll_id": poll_id,
        "feed": feed,
        "body": text,
        "fetched_at": at(fetched_at),
        **defaults,
        **overrides,
    }


def make_floor_poll(
    poll_id: int, floor: int, fetched_at: str | datetime, name: str = "Lift 1"
) -> dict:
    return make_poll(
        poll_id, "floor", {"name": name, "currentFloor": floor}, fetched_at
    )


def make_import_file(
    file_name: str, content: str | bytes, station_id: str | None = None
) -> dict:
    file_bytes = content.encode() if isinstance(content, str) else content
    return {"file_name": file_name, "station_id": station_id, "file_bytes": file_bytes}


def make_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()
