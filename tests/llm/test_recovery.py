"""Tests that results are unchanged when tasks fail after producing their output and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from hoistway.llm import filter_audit, merkle, queries, sharding
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(rng, 120) for _ in range(30)]
    texts += [
        texts[0],
        f"{texts[1]} kalo",
        f"{generate_text(rng, 100)} {texts[2][:300]}",
    ]
    documents(spark, list(enumerate(texts))).repartition(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.packed_pieces,
        queries.repeated_span_digests,
        queries.token_store_digests,
    ],
)
def test_map_task_retries_do_not_change_results(
    spark, corpus_dir, monkeypatch, tmp_path, query
):
    baseline_df = query(spark, corpus_dir)
    expected = sorted(baseline_df.collect())
    original_map_in_arrow = type(baseline_df).mapInArrow

    def map_and_fail(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise OSError("A loss made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", map_and_fail)
    assert sorted(query(spark, corpus_dir).collect()) == expected
    assert (tmp_path / "lost").exists()


@pytest.mark.parametrize(
    "operator",
    [
        filter_audit.extract_text_features,
        lambda df: sharding.assign_shards(df, 4),
        lambda df: merkle.build_manifest(
            df.withColumn("lang", col("doc_id") % 2), ["doc_id", "text"]
        ),
    ],
    ids=["filter_audit", "sharding", "merkle"],
)
def test_read_task_retries_do_not_change_results(spark, corpus_dir, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A loss made up for the test")

    df = queries.read_table(spark, corpus_dir, "documents")
    assert sorted(
        operator(df.mapInArrow(fail_first_attempt, df.schema)).collect()
    ) == sorted(operator(df).collect())
