"""Tests for the job catalog and the CLI."""

import pyarrow.parquet as pq
import pytest

from hoistway import catalog, cli
from hoistway.functions.clock import DAY, HOUR, MINUTE, WEEK
from hoistway.plans import usage
from hoistway.plans.imports_sql import IMPORT_FLOOR_CSV
from hoistway.storage import tables
from hoistway.streaming.ingest_sql import INGEST_FLOOR_POLLS
from tests.building import at, make_event, lift, stop

ALL_EVENT_KEYS = " UNION ".join(
    f"SELECT elevator_id, ts FROM {source}"
    for source in (
        "elevator_events",
        f"({IMPORT_FLOOR_CSV})",
        f"({INGEST_FLOOR_POLLS})",
    )
)


def test_cli_forwards_options_to_job(spark, snapshot, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    snapshot.add(tables.LIFTS, lift(1), lift(2))
    snapshot.add(
        tables.EVENTS,
        make_event(1, "2025-01-01", 1),
        make_event(2, "2025-01-01", 2),
        make_event(2, "2025-01-02", 3),
    )
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "current_floor",
            snapshot.folder,
            "--lifts",
            "Lift 2",
            "--end",
            "2025-01-02T00:30+01:00",
            "--output",
            output_path,
        ]
    )
    assert pq.read_table(output_path)["current_floor"].to_pylist() == [2]


def test_cli_prints_help_for_every_job(capsys):
    for args in ([], *([name] for name in catalog.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
        assert "usage: hoistway" in capsys.readouterr().out
