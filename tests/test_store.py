from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from hoistway.functions.clock import DAY
from hoistway.operators import keyed
from hoistway.operators.keyed import new, old
from hoistway.sources.dataset import Dataset, Scope
from hoistway.storage import folders, layout
from hoistway.storage.store import Store
from hoistway.storage.tables import EVENTS, HOURLY_ROLLUP, LIFTS, Table
from tests.building import (
    at,
    track_rows_written,
    list_data_files,
    make_event,
    lift,
    collect_sorted_rows,
    stop,
)

READINGS = Table(
    "readings",
    {"id": "string", "ts": "timestamp", "a": "int", "b": "int"},
    key=("id", "ts"),
)
BATCHED_READINGS = replace(READINGS, batched=True)
JANUARY = at("2025-01-10")
FEBRUARY = at("2025-02-10")
MARCH = at("2025-03-10")


@pytest.fixture
def readings(spark):
    return lambda *rows: spark.createDataFrame(list(rows), READINGS.schema)


def list_table_files(store: Store, table: Table) -> set[Path]:
    return list_data_files(store.root, table.name)


def test_insert_absent_skips_existing_keys_including_null_keys(
    spark, readings, store_dir
):
    store = Store(spark, store_dir)
    store.insert_absent(READINGS, readings((None, JANUARY, 1, 1), ("x", JANUARY, 1, 1)))
    inserted_df = store.insert_absent_returning(
        READINGS, readings((None, JANUARY, 2, 2), ("x", MARCH, 2, 2))
    )
    assert collect_sorted_rows(inserted_df) == [("x", MARCH, 2, 2)]
    assert collect_sorted_rows(store.read(READINGS), "id", "a") == [
        (None, 1),
        ("x", 1),
        ("x", 2),
    ]


def test_upsert_updates_only_listed_columns_in_affected_partitions(
    spark, readings, store_dir
):
    store = Store(spark, store_dir)
    store.upsert(
        READINGS,
        readings(
            ("x", JANUARY, 1, 1),
            ("x", MARCH, 1, 1),
            ("y", MARCH, 1, 9),
            ("z", MARCH, 1, 1),
        ),
    )
    january_files = {
        path
        for path in list_table_files(store, READINGS)
        if "2025-01" in path.parent.name
    }
    updates_df = readings(
        ("x", MARCH, None, 2), ("y", MARCH, 2, 2), ("new", FEBRUARY, 2, 2)
    )
    store.upsert(
        READINGS, updates_df, keyed.overwrite_columns(["a"]), when=new("b") > old("b")
    )
    assert collect_sorted_rows(store.read(READINGS)) == [
        ("new", FEBRUARY, 2, 2),
        ("x", JANUARY, 1, 1),
        ("x", MARCH, None, 1),
        ("y", MARCH, 1, 9),
        ("z", MARCH, 1, 1),
    ]
    assert january_files and january_files <= list_table_files(store, READINGS)


def test_failed_write_leaves_table_unchanged(spark, readings, store_dir):
    store = Store(spark, store_dir)
    store.overwrite(READINGS, readings(("x", JANUARY, 1, 1)))
    with pytest.raises(Exception, match="on purpose"):
        store.rewrite(
            READINGS,
            [READINGS.chunk_of(JANUARY)],
            lambda df: df.withColumn("a", raise_error("on purpose")),
        )
    assert collect_sorted_rows(store.read(READINGS)) == [("x", JANUARY, 1, 1)]


def test_next_write_recovers_partition_deleted_by_interrupted_commit(
    spark, readings, store_dir
):
    store = Store(spark, store_dir)
    store.overwrite(READINGS, readings(("x", JANUARY, 2, 2), ("y", JANUARY, 1, 1)))
    # Simulate Spark stopping after deleting the old partition but before moving the staged one into place.
    table_path = Path(READINGS.path(store_dir))
    (table_path / ".spark-staging-1").mkdir()
    (table_path / ".spark-staging-1" / "_SUCCESS").touch()
    (table_path / "chunk=2025-01-09").rename(
        table_path / ".spark-staging-1" / "chunk=2025-01-09"
    )
    for row in [("x", JANUARY, 3, 3), ("z", JANUARY, 4, 4)]:
        store.upsert(READINGS, readings(row))
    assert collect_sorted_rows(store.read(READINGS), "id", "a") == [
        ("x", 3),
        ("y", 1),
        ("z", 4),
    ]


def test_next_write_does_not_commit_task_output_from_killed_append(
    spark, readings, store_dir
):
    store = Store(spark, store_dir)
    store.append(READINGS, readings(("x", JANUARY, 1, 1)))
    # Simulate Spark being killed between task commit and job commit.
    task_dir = (
        Path(READINGS.path(store_dir)) / "_temporary" / "0" / "task_1_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    (task_dir.parents[2] / "chunk=2025-01-09").rename(task_dir / "chunk=2025-01-09")
    store.insert_absent(READINGS, readings(("x", JANUARY, 1, 1)))
    assert collect_sorted_rows(store.read(READINGS), "id") == ["x"]


def test_interrupted_first_write_does_not_create_table(
    spark, snapshot, store_dir, monkeypatch
):
    snapshot.add(EVENTS, make_event(1, JANUARY))
    store = Store(spark, store_dir, snapshot.folder)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(folders, "move", stop)
        store.create(EVENTS)
    assert not store.holds(EVENTS)
    store.create(EVENTS)
    assert collect_sorted_rows(spark.read.parquet(EVENTS.path(store_dir)), "ts") == [
        JANUARY
    ]


def test_failed_task_attempts_leave_no_partial_output(spark, store_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    unpartitioned_table = Table("numbers", {"id": "bigint"}, key=("id",), time=None)
    store = Store(spark, store_dir)
    for write, start_id in ((store.overwrite, 0), (store.append, 50_000)):
        write(
            unpartitioned_table,
            spark.range(start_id, start_id + 50_000, numPartitions=2).mapInArrow(
                fail_first_attempt, unpartitioned_table.schema
            ),
        )
    assert collect_sorted_rows(store.read(unpartitioned_table), "id") == list(
        range(100_000)
    )


def test_first_write_initializes_table_from_snapshot(spark, snapshot, store_dir):
    snapshot.add(
        EVENTS,
        make_event(1, JANUARY, 1),
        make_event(1, MARCH, 2),
        make_event(1, "1969-12-31", 3),
    )
    store = Store(spark, store_dir, snapshot.folder)
    assert store.has(EVENTS) and not store.holds(EVENTS)
    store.upsert(EVENTS, store.read(EVENTS, start=MARCH).withColumn("floor_no", lit(7)))
    assert collect_sorted_rows(Dataset(spark, store_dir).events, "floor_no") == [
        1,
        3,
        7,
    ]
    assert collect_sorted_rows(Dataset(spark, snapshot.folder).events, "floor_no") == [
        1,
        2,
        3,
    ]


def test_snapshot_is_read_only(spark, snapshot):
    with pytest.raises(ValueError, match="snapshot"):
        Store(spark, snapshot.folder, snapshot.folder).create(EVENTS)
    with pytest.raises(ValueError, match="snapshot"):
        Store(spark, snapshot.folder).create(EVENTS)


def test_missing_snapshot_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        Store(spark, snapshot=str(tmp_path / "mistyped"))


def test_time_range_read_prunes_partitions(spark, readings, store_dir):
    Store(spark, store_dir).overwrite(
        READINGS, readings(*(("x", ts, 1, 1) for ts in (JANUARY, FEBRUARY, MARCH)))
    )
    df = Dataset(spark, store_dir, Scope(start=FEBRUARY, end=FEBRUARY)).read(READINGS)
    assert collect_sorted_rows(df, "ts") == [FEBRUARY]
    assert [Path(path).parent.name for path in df.inputFiles()] == ["chunk=2025-02-06"]


def test_compaction_merges_files_in_fragmented_partitions(spark, readings, store_dir):
    store = Store(spark, store_dir)
    rows = [
        ("x", JANUARY, 1, 1),
        ("x", MARCH, 1, 1),
        ("y", MARCH, 1, 1),
        ("z", MARCH, 1, 1),
    ]
    for row in rows:
        store.append(READINGS, readings(row))
    assert store.compact(READINGS, max_files=2) == [READINGS.chunk_of(MARCH)]
    assert (
        len(list_table_files(store, READINGS)) == 2
        and collect_sorted_rows(store.read(READINGS)) == rows
    )


def test_expired_partitions_are_archived_and_hidden_from_all_readers(
    spark, readings, store_dir
):
    for store in (Store(spark), Store(spark, f"{store_dir}/it's here")):
        store.overwrite(READINGS, readings(("x", JANUARY, 1, 1), ("x", MARCH, 1, 1)))
        table_name = store.database().register(READINGS)
        files_before = list_table_files(store, READINGS)
        assert collect_sorted_rows(spark.table(table_name), "ts") == [JANUARY, MARCH]
        (archive_path,) = store.expire(READINGS, date(2025, 2, 6))
        assert collect_sorted_rows(
            spark.sql(f"SHOW PARTITIONS {table_name}"), "partition"
        ) == ["chunk=2025-03-06"]
        for df in (
            store.read(READINGS),
            spark.table(table_name),
            spark.read.parquet(READINGS.path(store.root)),
        ):
            assert collect_sorted_rows(df, "ts") == [MARCH]
        assert list_table_files(store, READINGS) < files_before and collect_sorted_rows(
            spark.read.parquet(archive_path), "ts"
        ) == [JANUARY]


def test_late_row_in_expired_partition_is_retained_until_next_expiry(
    spark, readings, store_dir
):
    store = Store(spark, store_dir)
    store.overwrite(READINGS, readings(("x", JANUARY, 1, 1), ("x", MARCH, 1, 1)))
    store.expire(READINGS, date(2025, 2, 6))
    inserted_df = store.insert_absent_returning(
        READINGS, readings(("late", JANUARY, 1, 1), ("x", JANUARY, 2, 2))
    )
    assert collect_sorted_rows(inserted_df, "id") == ["late"]
    store.upsert(READINGS, readings(("late", JANUARY, 3, 3)))
    assert collect_sorted_rows(store.read(READINGS)) == [
        ("late", JANUARY, 3, 3),
        ("x", MARCH, 1, 1),
    ]
    assert (
        len(store.expire(READINGS, date(2025, 2, 6))) == 1
        and len(store.archived(READINGS)) == 2
    )
    assert collect_sorted_rows(store.read(READINGS), "ts") == [MARCH]


def test_batched_table_appends_only_changed_rows_until_compaction(
    spark, readings, store_dir
):
    store = Store(spark, store_dir)
    store.overwrite(
        BATCHED_READINGS,
        readings(("z", MARCH, 1, None), ("x", MARCH, 1, 1), ("x", JANUARY, 1, 1)),
    )
    march_glob = f"'{BATCHED_READINGS.path(store_dir)}/chunk=2025-03-06/*.parquet'"
    for value, expected_rows_written in [(2, 2), (2, 0), (1, 1)]:
        with track_rows_written(store_dir) as counts:
            store.upsert(
                BATCHED_READINGS,
                readings(
                    ("x", MARCH, value, 1), ("y", MARCH, 5, 5), ("z", MARCH, 1, None)
                ),
            )
        assert counts.total() == expected_rows_written
        duckdb_rows = duckdb.sql(
            f"SELECT id, max_by(a, batch_id) FROM {march_glob} GROUP BY id, ts ORDER BY id"
        ).fetchall()
        assert (
            collect_sorted_rows(store.read(BATCHED_READINGS, start=MARCH), "id", "a")
            == [("x", value), ("y", 5), ("z", 1)]
            == duckdb_rows
        )
    assert collect_sorted_rows(
        spark.table(store.database().register(BATCHED_READINGS))
        .groupBy("chunk")
        .count(),
        "count",
    ) == [1, 3]
    assert store.compact(BATCHED_READINGS, max_files=64) == [
        BATCHED_READINGS.chunk_of(MARCH)
    ]
    (compacted_file,) = (
        path
        for path in list_table_files(store, BATCHED_READINGS)
        if "2025-03" in path.parent.name
    )
    assert pq.read_table(compacted_file)["id"].to_pylist() == ["x", "y", "z"]


def test_read_around_returns_only_requested_lifts_and_time_ranges(
    spark, snapshot, store_dir
):
    snapshot.add(
        EVENTS,
        *(
            make_event(elevator_id, JANUARY + days * DAY)
            for elevator_id in (1, 2, 3)
            for days in range(12)
        ),
    )
    store = Store(spark, store_dir, snapshot.folder)
    store.create(EVENTS)
    keys_df = spark.createDataFrame(
        [(1, JANUARY), (3, JANUARY + 5 * DAY)], "elevator_id long, ts timestamp"
    )
    assert collect_sorted_rows(
        store.read_around(EVENTS, keys_df, 2 * DAY), "elevator_id", "ts"
    ) == [
        (elevator_id, JANUARY + days * DAY)
        for elevator_id, days in [(1, 0), (1, 1), (3, 5), (3, 6)]
    ]


def test_registry_does_not_reuse_ids_after_truncation(spark, snapshot, store_dir):
    snapshot.add(LIFTS, lift(5))
    store = Store(spark, store_dir, snapshot.folder)
    store.overwrite(LIFTS, store.read(LIFTS).withColumn("elevator_id", lit(8)))
    store.overwrite(LIFTS, store.read(LIFTS).filter("false"))
    assert collect_sorted_rows(store.read(LIFTS)) == []
    assert store.next_id(LIFTS) == 9


def test_staging_uses_shared_folder_and_is_cleaned_up(spark):
    session = SimpleNamespace(
        conf={folders.SHARED_FOLDER_SETTING: "hdfs://cluster.invalid/shared"}
    )
    assert folders.WorkFolder(session, "stage").path.startswith(
        "hdfs://cluster.invalid/shared/"
    )
    with folders.stage_temporarily(spark.range(3)) as staged_df:
        staged_file = staged_df.inputFiles()[0]
        assert folders.exists(spark, staged_file)
    assert not folders.exists(spark, staged_file)
    with pytest.raises(ValueError):
        folders.WorkFolder(spark, "stage").remove("..")


def test_cleanup_removes_only_data_staged_in_its_context_even_on_error(spark):
    def create_staged_file() -> str:
        return folders.stage(spark.range(1)).inputFiles()[0]

    existing_file = create_staged_file()
    with folders.cleanup_staged_data():
        with pytest.raises(InterruptedError), folders.cleanup_staged_data():
            inner_file = create_staged_file()
            raise InterruptedError
        outer_file = create_staged_file()
        assert folders.exists(spark, outer_file) and not folders.exists(
            spark, inner_file
        )
    assert [
        folders.exists(spark, path)
        for path in (existing_file, outer_file, create_staged_file())
    ] == [True, False, True]


def test_shared_folder_config_is_optional_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [folders.shared_folder(session)]
        == [folders.shared_folder(session)]
        == checkpoint_dirs
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_config_is_required_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(session)


def test_event_file_count_does_not_grow_with_fleet_size(spark, snapshot, tmp_path):
    def write_and_count_files(elevator_ids):
        snapshot.add(
            EVENTS, *(make_event(elevator_id, JANUARY) for elevator_id in elevator_ids)
        )
        store = Store(spark, str(tmp_path / str(elevator_ids.stop)), snapshot.folder)
        store.create(EVENTS)
        assert store.read(EVENTS).count() == elevator_ids.stop // elevator_ids.step
        return len(list_table_files(store, EVENTS))

    assert write_and_count_files(range(0, 10_000, 500)) == write_and_count_files(
        range(10_000, 100_000, 500)
    )


def test_read_and_upsert_use_existing_finer_lift_group_partitioning(spark, store_dir):
    def make_events_df(*rows):
        return spark.createDataFrame(
            [make_event(elevator_id, JANUARY, floor) for elevator_id, floor in rows],
            EVENTS.schema,
        )

    existing_df = make_events_df((1500, 1), (9500, 1), (18_000, 1)).withColumns(
        EVENTS.partition(256)
    )
    existing_df.write.parquet(
        EVENTS.path(store_dir), partitionBy=list(EVENTS.partition_columns)
    )
    store = Store(spark, store_dir)
    store.upsert(EVENTS, make_events_df((9500, 2), (18_000, 3), (30_000, 4)))
    assert collect_sorted_rows(store.read(EVENTS), "elevator_id", "floor_no") == [
        (1500, 1),
        (9500, 2),
        (18_000, 3),
        (30_000, 4),
    ]
    assert {path.parent.name for path in list_table_files(store, EVENTS)} == {
        f"lift_group={group_id}" for group_id in (1, 9, 17, 29)
    }


def test_rollup_read_shuffles_only_updated_partitions_with_bounded_task_size(
    spark, store_dir, monkeypatch, capsys
):
    def make_rollup_df(ts, lift_count, trip_count):
        return spark.createDataFrame(
            [
                (elevator_id, ts, 1.0, 1, 1, trip_count)
                for elevator_id in range(lift_count)
            ],
            HOURLY_ROLLUP.schema,
        )

    def get_physical_plan():
        store.read(HOURLY_ROLLUP).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(layout, "_ROWS_PER_TASK", 10)
    store = Store(spark, store_dir)
    store.upsert(
        HOURLY_ROLLUP,
        make_rollup_df(JANUARY, 3, 1).union(make_rollup_df(MARCH, 400, 2)),
    )
    assert "Exchange" not in get_physical_plan()
    store.upsert(HOURLY_ROLLUP, make_rollup_df(MARCH, 5, 3))
    _, pre_shuffle_plan = get_physical_plan().split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    rollup_df = store.read(HOURLY_ROLLUP)
    assert collect_sorted_rows(rollup_df, "trip_count") == [1] * 3 + [2] * 395 + [3] * 5
    assert (
        max(
            collect_sorted_rows(
                rollup_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        <= 25
    )
