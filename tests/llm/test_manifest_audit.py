"""Tests for auditing dataset copies against a stored manifest. All tampering is simulated."""

import pyarrow as pa
from pyspark.sql.functions import col, when

from hoistway.llm import merkle
from tests.llm.corpus import make_df, with_conflicting_columns

FIELDS = ("doc_id", "lang", "text")


def documents(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), lang=pa.string(), text=pa.string())


def test_audit_against_stored_manifest_reports_status_per_document(spark, tmp_path):
    shared_rows = [
        (None, "en", "no id"),
        (1, None, None),
        (2, "de", "ä" * 200_000),
        (3, "en", "twice"),
    ]
    source_df = documents(
        spark,
        [
            *shared_rows,
            (3, "en", "twice"),
            (4, "en", ""),
            (5, "en", "lost"),
            (6, "en", "true"),
        ],
    )
    merkle.build_manifest(source_df, FIELDS).write.parquet(str(tmp_path / "manifest"))
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    root = manifest_df.first().root

    copy_df = documents(
        spark, [*shared_rows, (4, "en", None), (6, "en", "forged"), (7, "en", "new")]
    )
    forged_leaf = (
        copy_df.filter("doc_id = 6").select(merkle.leaf_hash(FIELDS)).first()[0]
    )
    forged_df = manifest_df.withColumn(
        "leaf", when(col("doc_id") == 6, forged_leaf).otherwise(col("leaf"))
    )
    audit_df = merkle.audit_copy(
        with_conflicting_columns(copy_df, "leaf", "proof", "status"),
        forged_df,
        root,
        FIELDS,
    )
    assert {row.doc_id: row[1:] for row in audit_df.collect()} == {
        None: ("intact", 1, 1),
        1: ("intact", 1, 1),
        2: ("intact", 1, 1),
        3: ("changed", 2, 1),
        4: ("changed", 1, 1),
        5: ("missing", 1, 0),
        6: ("unproven", 1, 1),
        7: ("added", 0, 1),
    }
    assert {
        row.status
        for row in merkle.audit_copy(source_df, manifest_df, "0" * 64, FIELDS).collect()
    } == {"unproven"}
    assert merkle.audit_copy(
        copy_df.limit(0), manifest_df.limit(0), root, FIELDS
    ).isEmpty()
