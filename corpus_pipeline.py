"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication and sequence packing.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns.
Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the maximum text value. Every stage
treats null text as empty, processes long texts without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hoistway.llm import minhash, quality, queries, repeated_spans
from hoistway.llm.frames import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    deduplicate_by_id,
    limit_arrow_batch_bytes,
)
from hoistway.storage.folders import WorkFolder, cleanup_staged_data, stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    limit_arrow_batch_bytes(spark)
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, quality.evaluate_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    limit_arrow_batch_bytes(spark)
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, minhash.find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, update ``n_chars``, and drop documents that become empty."""
    limit_arrow_batch_bytes(spark)
    docs = deduplicate_by_id(docs)
    changed = stage(
        repeated_spans.remove_repeats(docs)
        .filter("n_removed > 0")
        .select("doc_id", "text")
    )
    changed_ids = broadcast_if_small(changed.select("doc_id"))
    shortened = docs.drop("text").join(changed.filter("text != ''"), "doc_id")
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return _select_original_columns(
        docs, docs.join(changed_ids, "doc_id", "left_anti").unionByName(shortened)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, and write them to ``output_dir`` if set."""
    limit_arrow_batch_bytes(spark)
    return queries.packing_layout(docs, output_dir=output_dir)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is kept in the shared folder.

    Pass a new ``output_dir`` to save the training sequences; otherwise only their layout is computed.
    """
    work_folder = WorkFolder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage_fn in STAGES:
        options = {"output_dir": output_dir} if stage_fn is pack_sequences else {}
        with eager_shuffle_cleanup(spark), cleanup_staged_data():
            stage_fn(spark, docs, sf_dir, **options).write.parquet(
                f"{work_folder.path}/{name}"
            )
        if previous_stage:
            work_folder.remove(previous_stage)
        docs = spark.read.parquet(f"{work_folder.path}/{name}")
        previous_stage = name
    return docs


def _drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(
        filter_results.filter("NOT kept").select("doc_id")
    )
    return _select_original_columns(
        docs, docs.join(rejected_ids, "doc_id", "left_anti")
    )


def _select_original_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name}`" for name in docs.columns))
