import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from hoistway.llm import filter_audit, queries, queries_sql
from tests.comparing import assert_results_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    get_sample_dir,
    run_sample_sql,
    with_conflicting_columns,
)


def run_filter_audit(spark, data_dir, rows, labels):
    docs_df = make_df(
        spark, rows, doc_id=pa.int64(), lang=pa.string(), text=pa.string()
    )
    input_df = with_conflicting_columns(
        docs_df,
        "part",
        "failed",
        "removed",
        "digest",
        "words",
        "quality",
        "n_chars",
        "is_copy",
    )
    input_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = make_df(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return sorted(
        map(tuple, queries.filter_interactions(spark, str(data_dir)).collect())
    )


def brute_force_audit(rows, labels):
    """Compute the expected audit by applying the filters sequentially in every possible order."""

    def get_failed_filters(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier_texts = [
            other_text or ""
            for key, _, other_text in rows
            if None not in (key, doc_id) and key < doc_id
        ]
        failure_flags = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text),
            text in earlier_texts,
        )
        return {name for name, failed in zip("ABCDE", failure_flags) if failed}

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[col_idx] == 1} for col_idx in (1, 2)
    )
    steps, shapley = [], Counter()
    for group in {lang or "" for _, lang, _ in rows}:
        group_rows = [
            (key, get_failed_filters(key, text or ""))
            for key, lang, text in rows
            if (lang or "") == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed_ids = [key for key, failed in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[1]]
                n_redundant = sum(name in failed for _, failed in group_rows) - len(
                    removed_ids
                )
                n_unique = sum(failed == {name} for _, failed in group_rows)
                label_counts = (
                    sum(key in labelled_ids for key in removed_ids)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *label_counts,
                    )
                )
                shapley[group, name] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_audit_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(100)]
    boundary_texts = [
        " ".join(vocab[:count] + ["w0"] * (100 - count)) for count in (79, 80, 100)
    ]
    boundary_texts += [" ".join(vocab[:99]), "A" + "é" * 9, "A" + "🙂" * 8]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(rng, 300_000)]
    for _ in range(40):
        texts.append(
            rng.choice([str, str.upper])(generate_text(rng, rng.choice([20, 110, 900])))
            + rng.choice(" |#.")
        )
    rows = [
        (i - 20, rng.choice(["en", "de", "", None]), text)
        for i, text in enumerate(texts + texts[::3])
    ]
    rows += [
        rows[7],
        rows[-1],
        (None, "en", texts[30]),
        (5, "de", texts[31]),
        (999, "ok", " ".join(vocab[::-1])),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2]))
        for doc_id in (*range(-10, 70), 3, 3, 4)
    ]
    assert run_filter_audit(spark, tmp_path, rows, labels) == brute_force_audit(
        rows, labels
    )


def test_large_duplicate_group_keeps_one_document_across_languages(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(100))
    steps = run_filter_audit(
        spark,
        tmp_path,
        [(doc_id, "ab"[doc_id % 2], text) for doc_id in range(1, 3001)],
        [],
    )
    assert {row[0]: row[3:5] for row in steps if row[1:3] == ("EABCD", 1)} == {
        "a": (0, 1500),
        "b": (1, 1499),
    }


def test_empty_table(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []) == []


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.integers(1, 5).flatmap(
        lambda n: st.lists(st.integers(0, 10**15), min_size=2**n - 1, max_size=2**n - 1)
    )
)
def test_shapley_values_equal_mean_marginal_contributions(values):
    payoffs = [0, *values]
    n_players = len(values).bit_length()
    gains = Counter()
    for order in permutations(range(n_players)):
        coalition = 0
        for player in order:
            gains[player] += payoffs[coalition | 1 << player] - payoffs[coalition]
            coalition |= 1 << player
    assert filter_audit.shapley_values(payoffs) == [
        Fraction(gains[i], factorial(n_players)) for i in range(n_players)
    ]


def test_audit_supports_custom_filters(spark):
    df = spark.range(12)
    failure_conditions = {"x": col("id") % 2 == 0, "y": when(col("id") % 3 == 0, True)}
    steps_df = filter_audit.audit_filters(df, failure_conditions, lit(None)).filter(
        "filter_order = 'yx'"
    )
    assert sorted(steps_df.collect()) == [
        ("", "yx", 1, 8, 4, 0, 2, 6),
        ("", "yx", 2, 4, 4, 2, 4, 10),
    ]
    with pytest.raises(ValueError):
        filter_audit.audit_filters(df, {}, lit(""))


def test_sample_matches_reference_sql(spark):
    assert_results_equal(
        queries.filter_interactions(spark, get_sample_dir()),
        run_sample_sql(queries_sql.FILTER_INTERACTIONS),
    )
