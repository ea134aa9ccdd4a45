import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hoistway.llm import queries, queries_sql, sharding
from tests.comparing import assert_results_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    run_sample_sql,
    with_conflicting_columns,
)


def collect_shard_assignments(df, num_shards, **options):
    result = sharding.assign_shards(df, num_shards, **options)
    return sorted(result.select("shard", "slot", "doc_id", "text", "size").collect())


def compute_reference_shards(rows, num_shards):
    sizes = [len((text or "").encode()) + 8 for _, text in rows]
    offset = 0
    total_bytes = sum(sizes)
    next_slot = Counter()
    for row, size in zip(rows, sizes):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        yield shard, next_slot[shard], *row, size
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1


@pytest.mark.parametrize(
    ("shards", "partitions", "range_bytes"),
    [(1, 1, 1 << 30), (24, 3, 1 << 30), (5, 7, 2000)],
)
def test_shard_boundaries_match_single_pass_reference(
    spark, shards, partitions, range_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 30)] * 150,
        *(generate_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result = collect_shard_assignments(
        documents(spark, rows).repartition(partitions), shards, range_bytes=range_bytes
    )
    assert result == list(compute_reference_shards(sorted(rows), shards))
    shard_sizes = [
        sum(row.size for row in result if row.shard == shard) for shard in range(shards)
    ]
    assert max(abs(size - sum(shard_sizes) / shards) for size in shard_sizes) <= max(
        row.size for row in result
    )


def test_document_larger_than_shard_is_not_split(spark):
    rows = [(1, "a"), (2, "ü" * 2_000_000), (3, None)]
    assert [
        (row.shard, row.slot, row.size)
        for row in collect_shard_assignments(documents(spark, rows), 5)
    ] == [(0, 0, 9), (2, 0, 4_000_008), (4, 0, 8)]


def test_duplicate_and_null_id_rows_get_distinct_slots(spark):
    rows = [(None, "x"), (None, None), *[(1, "same")] * 9, (1, "other"), (2, "")]
    result = collect_shard_assignments(documents(spark, rows), 4)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert result == list(
        compute_reference_shards([(row.doc_id, row.text) for row in result], 4)
    )
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert result == collect_shard_assignments(
        documents(spark, rows[::-1]).repartition(5), 4
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    passthrough_columns = ("range", "index", "content", "first", "a.b")
    (row,) = sharding.assign_shards(
        with_conflicting_columns(
            documents(spark, [(1, "a")]), *passthrough_columns, "shard", "size"
        ),
        1,
    ).collect()
    assert [
        row[name] for name in (*passthrough_columns, "row", "size", "shard", "slot")
    ] == ["clash"] * 6 + [9, 0, 0]


def test_empty_table(spark):
    assert collect_shard_assignments(documents(spark, []), 3) == []
    with pytest.raises(ValueError):
        collect_shard_assignments(documents(spark, []), 0)


def test_written_shards_preserve_document_order(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id:03d}") for doc_id in range(120)]
    manifest_df = sharding.write_shards(
        sharding.assign_shards(documents(spark, rows), 3), str(tmp_path / "shards")
    )
    assert sorted(manifest_df.collect()) == [
        (shard, 40, 640, 40 * shard, 40 * shard + 39) for shard in range(3)
    ]
    second_shard = pq.read_table(tmp_path / "shards" / "shard=1").sort_by("slot")
    assert second_shard["text"].to_pylist() == [text for _, text in rows[40:80]]


def test_sample_matches_reference_sql_without_python_workers(spark):
    result = queries.balanced_shards(spark, get_sample_dir())
    assert_results_equal(
        result.select("doc_id", "size", "shard", "slot"),
        run_sample_sql(queries_sql.SHARD_ASSIGNMENTS),
    )
    checksums = {
        doc_id: zlib.crc32(text.encode())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    assert dict(result.select("doc_id", "text_crc32").collect()) == checksums
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        result._jdf.queryExecution().executedPlan().toString(),
    )
