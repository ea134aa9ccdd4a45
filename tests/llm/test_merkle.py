import random
from collections import Counter

import pyarrow as pa
import pytest

from hoistway.llm import merkle
from hoistway.llm.merkle import TreeConfig
from tests.llm import plain_merkle
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def documents(spark, rows):
    str_type = pa.string()
    return make_df(
        spark,
        rows,
        doc_id=pa.int64(),
        source=str_type,
        lang=str_type,
        n_chars=pa.int32(),
        text=str_type,
    )


def corpus(sizes):
    rng = random.Random(1)
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    doc_ids = rng.sample(range(-(10**12), 10**12), len(languages))
    return [
        (doc_id, "web", lang, 7, generate_text(rng, 3))
        for doc_id, lang in zip(doc_ids, languages)
    ]


def entries(manifest_df):
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest_df.collect()
    )


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [
        (
            TreeConfig(),
            dict(
                zip(
                    [None, "", "a", "Z", "é", "\uffff", "🙂", "n", "d"],
                    [1, 2, 8, 9, 64, 65, 512, 513, 4097],
                )
            ),
        ),
        (TreeConfig(2, 2), {f"lang {size}": size for size in range(1, 20)}),
        (TreeConfig(8, 1), {"en": 73}),
        (TreeConfig(), {"en": 1}),
    ],
)
def test_blockwise_manifest_matches_reference_tree(spark, shape, sizes):
    rows = corpus(sizes)
    manifest_df = merkle.build_manifest(
        documents(spark, rows).repartition(3), shape=shape
    )
    assert entries(manifest_df) == Counter(plain_merkle.manifest(rows, shape.arity))


def test_edge_case_rows_have_valid_inclusion_proofs(spark):
    rows = [
        (i, None if i % 2 else "-", "en", None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "ü" * 2_000_000])
    ]
    rows += [
        rows[3],
        (3, "1:a", "en", -1, "b"),
        (None, "web", "en", 0, ""),
        (None,) * 5,
    ]
    manifest_df = merkle.build_manifest(
        with_conflicting_columns(
            documents(spark, rows), "leaf", "tree", "root", "proof", "range"
        )
    )
    assert entries(manifest_df) == Counter(plain_merkle.manifest(rows))
    assert manifest_df.filter(
        merkle.compute_root_from_proof("leaf", "proof") == manifest_df.root
    ).count() == len(rows)


def test_verify_copy_flags_only_modified_and_missing_rows(spark):
    rows = [(i, "web", "ab"[i % 2], 4, "Text") for i in range(30)] + [
        (9, "web", "a", 4, "Twin"),
        (None,) * 5,
    ]
    modified = [
        (0, "web", "a", 4, "text"),
        (1, "web", "a", 4, "Text"),
        (2, None, "a", 4, "Text"),
    ]
    copy_rows = [*modified, *rows[4:], (99, "web", "a", 5, "Added")]
    result_df = merkle.verify_copy(documents(spark, rows), documents(spark, copy_rows))
    assert entries(result_df) == Counter(plain_merkle.manifest(rows))
    failures = sorted(result_df.filter("NOT verified").collect())
    expected = [
        plain_merkle.fold(plain_merkle.leaf(row), failure.proof)
        for row, failure in zip(modified, failures)
    ]
    assert [(row.doc_id, row.folded_root) for row in failures] == list(
        enumerate([*expected, None])
    )


def test_empty_table(spark):
    assert (
        merkle.verify_copy(documents(spark, []), documents(spark, [])).collect() == []
    )
    with pytest.raises(ValueError):
        TreeConfig(arity=1)
