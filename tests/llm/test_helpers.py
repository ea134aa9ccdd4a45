import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from hoistway.llm import arrays, frames
from hoistway.llm.arrays import Ragged
from tests.llm.corpus import documents, with_conflicting_columns


def test_xxhash64_matches_spark(spark):
    df = spark.range(-50, 50).select(
        "id", (col("id") * 10**17 / 7).cast("long").alias("other")
    )
    table = df.withColumn("hash", xxhash64("id", "other")).toArrow()
    assert (
        arrays.xxhash64(table["id"].to_numpy(), table["other"].to_numpy()).tolist()
        == table["hash"].to_pylist()
    )


def test_range_hashes_depend_only_on_exact_content():
    texts = [
        b"",
        b"\0",
        b"\0\0",
        b"a" * 8,
        b"a" * 9,
        b"a" * 40 + b"b",
        b"a" * 40 + b"c",
        b"a" * 8 + b"b" * 8 + b"c" * 8,
    ]
    ranges = Ragged.of_bytes(
        pa.array([*texts, b"a" * 8 + b"c" * 8 + b"b" * 8, *reversed(texts)])
    )
    hashes = arrays.hash_ranges(
        ranges.values, ranges.offsets[:-1], ranges.lengths
    ).tolist()
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(texts) + 1


def test_iter_groups_merges_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [2], [2, 3, 4], [4])
    ]
    assert [
        group["key"].to_pylist() for group in arrays.iter_groups(batches, "key")
    ] == [[1, 1, 1], [2, 2], [3], [4, 4]]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_deduplicate_keeps_one_row_per_id(spark, broadcast_bytes):
    df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, "a"),
                (1, "b"),
                (1, None),
                (2, None),
                (2, None),
                (None, "c"),
                (3, "d"),
            ],
        )
    )
    deduped_df = frames.deduplicate_by_id(df, broadcast_bytes=broadcast_bytes)
    assert deduped_df.columns == df.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]


def test_single_duplicate_id_does_not_shuffle_corpus(spark, capsys):
    deduped_df = frames.deduplicate_by_id(
        spark.range(1000).selectExpr("string(id) AS text", "greatest(id, 1) AS doc_id")
    )
    deduped_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id) == [
        (str(i), i) for i in range(1, 1000)
    ]


def test_group_aggregates_keep_skewed_key_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(9000).withColumn(
        "key", when(col("id") < 3000, -1).otherwise(col("id"))
    )
    result_df = frames.with_group_aggregates(
        df, ["key"], "id", count("*").alias("size"), having=col("size") > 1
    )
    partition_counts = result_df.groupBy(spark_partition_id(), "size").count().collect()
    assert {row.size for row in partition_counts} == {3000}
    assert sum(row["count"] for row in partition_counts) == 3000
    assert max(row["count"] for row in partition_counts) < 900


def test_range_hashes_are_offset_independent_and_detect_single_byte_changes():
    data = bytes(range(1, 42))
    variants = [data[:length] for length in range(42)]
    variants += [
        prefix[:i] + b"\0" + prefix[i + 1 :]
        for prefix in variants
        for i in range(len(prefix))
    ]
    ranges = arrays.Ragged.of_bytes(pa.array(variants * 40))
    hashes = arrays.hash_ranges(
        ranges.values, ranges.offsets[:-1], ranges.lengths
    ).reshape(40, -1)
    assert (hashes == hashes[0]).all()
    assert len(set(hashes[0].tolist())) == len(variants)
