import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from hoistway.llm.tokenizing import resolve_vocabulary_path
from hoistway.storage.folders import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def documents(spark, rows):
    rows = [(text, doc_id, "xx", None, len(text or "")) for doc_id, text in rows]
    return make_df(
        spark,
        rows,
        text=pa.string(),
        doc_id=pa.int64(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )


def make_texts_with_duplicates():
    rng = random.Random(1)
    texts = dict(
        enumerate(
            [*(generate_text(rng, 150) for _ in range(60)), generate_text(rng, 30_000)]
        )
    )
    return texts | {
        100: texts[0],
        101: f"{texts[1]} kalo",
        102: f"{generate_text(rng, 100)}.{texts[2][:300]}.{generate_text(rng, 50)}",
        103: texts[60][1000:2000],
        104: "ka lo mi " * 50,
    }


def test_each_stage_handles_edge_cases_and_preserves_unaffected_rows(spark):
    texts = make_texts_with_duplicates() | dict(enumerate(EDGE_CASE_TEXTS, 200))
    rows = [*texts.items(), (3, texts[3]), (4, None), (None, texts[5])]
    docs_df = stage(
        with_conflicting_columns(
            documents(spark, rows), "kept", "n_removed", "component_id", "start", "a.b"
        )
    )
    results = {
        name: stage_fn(spark, docs_df, "") for name, stage_fn in corpus_pipeline.STAGES
    }
    assert {row.doc_id for row in results.pop("packing").collect()} == texts.keys()
    assert all(df.dtypes == docs_df.dtypes for df in results.values())

    def expected_rows_without(*removed_ids):
        return sorted(
            (doc_id, text, len(text or ""))
            for doc_id, text in texts.items()
            if doc_id not in removed_ids
        )

    actual = {
        name: sorted(df.select("doc_id", "text", "n_chars").collect())
        for name, df in results.items()
    }
    assert actual["quality_rules"] == expected_rows_without(104, *range(200, 300))
    assert actual["near_dedup"] == expected_rows_without(100, 101)
    texts |= {101: " kalo", 102: texts[102].replace(texts[2][:300], "")}
    assert actual["suffix_array_dedup"] == expected_rows_without(100, 103)


def test_pipeline_packs_retained_documents_and_cleans_up_intermediate_output(
    spark, tmp_path, monkeypatch
):
    documents(spark, make_texts_with_duplicates().items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        "hoistway.storage.folders.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    layout = sorted(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "sequences")).collect()
    )
    assert {row.doc_id for row in layout} == {*range(61), 102}
    assert [path.name for path in tmp_path.glob("shared/hoistway/*/*")] == ["packing"]

    output_rows = spark.read.parquet(str(tmp_path / "sequences")).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in output_rows}
    actual = defaultdict(list)
    for chunk in layout:
        actual[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    cleaned = make_texts_with_duplicates()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json", None))
    cleaned[102] = cleaned[102].replace(cleaned[2][:300], "")
    assert actual == {
        doc_id: [*tokenizer.encode(cleaned[doc_id], add_special_tokens=False).ids, 2]
        for doc_id in actual
    }
    assert sum(row.n_tokens for row in output_rows) == sum(map(len, actual.values()))


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
