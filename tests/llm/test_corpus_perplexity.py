import math
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from hoistway.llm import integers, kneser_ney, quality
from hoistway.llm.corpus_perplexity import PartitionConfig, score_leave_one_out
from hoistway.llm.integers import (
    compress,
    compress_counts,
    decompress,
    decompress_counts,
    stable_argsort,
)
from hoistway.storage import folders
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import (
    generate_gibberish,
    get_quality_verdicts,
    compute_reference_counts,
    build_reference_kneser_ney,
)


def documents(spark, rows):
    return make_df(
        spark,
        rows,
        doc_id=pa.int64(),
        lang=pa.string(),
        text=pa.string(),
        counted=pa.bool_(),
    )


def collect_perplexities(scored_df):
    return [row.perplexity for row in sorted(scored_df.collect())]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(1 << 63), (1 << 63) - 1), st.integers(0, 300), st.just(0)
        )
    )
)
def test_column_compression_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(decompress(compress(*columns)), columns)
    assert np.array_equal(
        decompress_counts(compress_counts(*columns.repeat(3, axis=1))),
        columns.repeat(3, axis=1),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, (1 << 64) - 1)))
def test_stable_argsort_orders_hashes_differing_only_in_low_bits(hashes):
    assert stable_argsort(np.array(hashes, np.uint64)).tolist() == sorted(
        range(len(hashes)), key=hashes.__getitem__
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9) | st.integers(0, (1 << 63) - 1), st.integers(0, 300)
        )
    )
)
def test_compression_by_magnitude_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(
        integers.decompress_by_magnitude(integers.compress_by_magnitude(*columns)),
        columns,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, (1 << 64) - 1), min_size=1).map(sorted)
)
def test_sorted_hash_compression_round_trips(hashes):
    assert (
        integers.decompress_sorted_hashes(
            integers.compress_sorted_hashes(np.array(hashes, np.uint64))
        ).tolist()
        == hashes
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, order):
    rng = random.Random(1)
    texts = [generate_text(rng, 60) for _ in range(20)] + [
        "ka | lo | ka | lo |",
        *EDGE_CASE_TEXTS,
    ]
    df = documents(
        spark, [(doc_id, None, text, True) for doc_id, text in enumerate(texts, -5)]
    )
    expected = [
        build_reference_kneser_ney(texts, order, without=i)(text)
        for i, text in enumerate(texts)
    ]
    assert collect_perplexities(
        score_leave_one_out(with_conflicting_columns(df, "block", "language"), order)
    ) == pytest.approx(expected)


def test_multi_block_multi_pass_scores_match_fitted_model(spark):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, 80)} {shared_passage * (i % 3 == 0)} {'ka lo ' * (i % 7)}"
        for i in range(150)
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, rng.choice(["xx", "yy", None]), text, doc_id % 10 != 0)
        for doc_id, text in enumerate(texts)
    ]
    df = documents(
        spark,
        [
            *rows,
            rows[1],
            (900, "uncounted", shared_passage, None),
            (901, *rows[3][1:3], False),
        ],
    )
    expected = collect_perplexities(
        kneser_ney.score(df, kneser_ney.fit(df.filter("counted")), leave_out=True)
    )
    partition_config = PartitionConfig(
        max_passes=2,
        least_pass_bytes=1,
        block_bytes=8000,
        shard_words=500,
        stretch_words=300,
    )
    assert collect_perplexities(
        score_leave_one_out(df, portions=partition_config)
    ) == pytest.approx(expected, rel=1e-9)
    assert not folders.glob_paths(
        spark, f"{folders.shared_folder(spark)}/hoistway/perplexity-*"
    )


def test_intermediate_files_stay_under_half_the_corpus_size(spark, monkeypatch):
    # Synthetic Zipf-distributed words, to mimic the long tail of rare words in natural text.
    word_ids = np.random.default_rng(1).zipf(1.15, (2400, 300)) * 2654435761 % (1 << 32)
    texts = [" ".join(f"{word_id:x}" for word_id in doc) for doc in word_ids.tolist()]
    df = documents(
        spark, [(doc_id, "xx", text, True) for doc_id, text in enumerate(texts)]
    ).coalesce(1)
    sizes = []
    original_remove = folders.WorkFolder.remove

    def measure_and_remove(work_folder, *names):
        sizes.append(folders.get_file_count_and_size(spark, work_folder.path)[1])
        original_remove(work_folder, *names)

    monkeypatch.setattr(folders.WorkFolder, "remove", measure_and_remove)
    assert score_leave_one_out(
        df, portions=PartitionConfig(least_pass_bytes=1, block_bytes=1 << 19)
    ).count() == len(texts)
    assert max(sizes) / sum(map(len, texts)) < 0.5


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0.0, 0.5, 0.75, 1.0, 1.0]), min_size=1, max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_memorized_ngram_flags_match_reference(ratios_by_doc):
    def is_memorized(ratios, position):
        windows = (
            ratios[start : start + 8]
            for start in range(max(position - 7, 0), position + 1)
        )
        return any(
            len(window) == 8
            and all(window)
            and sum(ratio >= 0.75 for ratio in window) > 4
            for window in windows
        )

    flags = kneser_ney.flag_memorized_ngrams(
        np.concatenate(ratios_by_doc),
        np.repeat(np.arange(len(ratios_by_doc)), list(map(len, ratios_by_doc))),
    )
    assert flags.tolist() == [
        is_memorized(ratios, position)
        for ratios in ratios_by_doc
        for position in range(len(ratios))
    ]


def test_quality_verdicts_and_perplexity_bounds_match_reference(spark):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(80)) for _ in range(30)]
    texts += [
        generate_gibberish(rng, 80),
        generate_gibberish(rng, 49),
        "ka lo mi " * 30,
        *EDGE_CASE_TEXTS[4:],
    ]
    scores = {
        text: build_reference_kneser_ney(texts, 3, without=i)(text)
        for i, text in enumerate(texts)
    }
    eligible_texts = [
        text
        for text in texts
        if (counts := compute_reference_counts(text))[0] >= 50
        and 2 * counts[-1] <= counts[0]
    ]
    log_scores = sorted(round(math.log(scores[text]), 3) for text in eligible_texts)
    spread = math.exp(
        3
        * min(
            high - low
            for low, high in zip(log_scores, log_scores[len(log_scores) // 2 :])
        )
        / 1.349
    )
    median = math.exp(statistics.median(log_scores))
    lower_bound = median / min(max(spread, 2), 3)
    upper_bound = median * min(max(spread, 3), 4.5)

    texts_with_duplicates = texts + texts[28:32] * 5
    verdicts = get_quality_verdicts(
        spark, [("xx", text) for text in texts_with_duplicates]
    )
    assert [row.perplexity for row in verdicts] == pytest.approx(
        [scores[text] for text in texts_with_duplicates]
    )
    assert (verdicts[0].lowest, verdicts[0].highest) == pytest.approx(
        (lower_bound, upper_bound)
    )
    accepted_texts = {
        text for text in eligible_texts if lower_bound <= scores[text] <= upper_bound
    }
    assert [row.kept for row in verdicts] == [
        text in accepted_texts for text in texts_with_duplicates
    ]
    assert len(accepted_texts) == len(eligible_texts) - 1


def test_task_retries_do_not_change_scores(spark, monkeypatch, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, 60) for _ in range(8)]
    df = documents(
        spark, [(doc_id, "xx", text, True) for doc_id, text in enumerate(texts)]
    ).coalesce(2)

    def fail_first_attempt(step):
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / step).touch()
            raise OSError("A loss made up for the test")

    def wrap_map_func(func):
        def map_then_fail(batches):
            yield from func(batches)
            fail_first_attempt("map")

        return map_then_fail

    def inject_failure(target, method, wrap):
        original = getattr(type(target), method)
        monkeypatch.setattr(
            type(target),
            method,
            lambda self, func, schema: original(self, wrap(func), schema),
        )

    grouped = df.groupBy("lang")
    inject_failure(df, "mapInArrow", wrap_map_func)
    inject_failure(
        grouped,
        "applyInArrow",
        lambda func: lambda table: fail_first_attempt("group") or func(table),
    )
    inject_failure(
        grouped.cogroup(grouped),
        "applyInArrow",
        lambda func: lambda left, right: fail_first_attempt("pair")
        or func(left, right),
    )
    expected = [
        build_reference_kneser_ney(texts, 2, without=i)(text)
        for i, text in enumerate(texts)
    ]
    assert collect_perplexities(score_leave_one_out(df, 2)) == pytest.approx(expected)
    assert len(list(tmp_path.iterdir())) == 3


def test_empty_table(spark):
    assert score_leave_one_out(documents(spark, [])).count() == 0
