import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.llm import queries
from hoistway.llm.deep_shallow import rank_suffixes, suffix_keys
from hoistway.llm.repeated_spans import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_remove_spans(rows, length=50):
    """Remove byte n-grams seen in earlier documents and return ``{doc_id: (removed spans, remaining bytes)}``."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        ngrams = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[offset : offset + length] = b"\1" * length
        seen.update(ngrams)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 20, b"ab" * 12]),
        max_size=30,
    ),
    st.integers(0, 3),
)
def test_suffix_ranks_match_naive_sort(parts, shallow_words):
    data = b"".join(parts)
    starts = np.arange(len(data))
    keys = suffix_keys(
        np.frombuffer(data, np.uint8), starts, np.minimum(len(data) - starts, 50)
    )
    suffixes = [
        (offset // 100, data[offset : offset + 50]) for offset in range(len(data))
    ]
    sorted_suffixes = sorted(suffixes)
    assert rank_suffixes(keys, starts // 100, shallow_words).tolist() == [
        sorted_suffixes.index(suffix) for suffix in suffixes
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowded_runs"),
    [(50, 4 << 20, 8192), (50, 9000, 5), (12, 30_000, 40)],
)
def test_matches_brute_force(spark, configure, length, block_bytes, crowded_runs):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": crowded_runs * 8})
    rng = random.Random(length)
    footer = generate_text(rng, 20)
    long_text = generate_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[20_000:70_000],
        "ab" * 400,
        "ba" * 90,
        footer * 3,
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 20))} {footer} {generate_text(rng, rng.randint(0, 20))}"
        for _ in range(60)
    ]
    texts += [
        long_text[offset : offset + rng.randint(length - 8, length + 8)]
        for offset in range(0, 60_000, 600)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    df = with_conflicting_columns(
        documents(spark, [*rows, *rows[:9], (None, long_text)]),
        "block",
        "spans",
        "n_bytes",
        "bucket",
    )
    result = remove_repeats(df, length, block_bytes, crowded_runs).collect()
    assert len(result) == len(rows)
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept_bytes) for row in result
    } == brute_force_remove_spans(rows, length)


def test_matches_do_not_cross_documents_and_partial_characters_are_dropped(spark):
    letters = "".join(map(chr, range(48, 122)))
    rows = [
        (1, letters[:37]),
        (2, letters[37:]),
        (3, f"é{letters}é"),
        (4, f"aɩ{letters}èb"),
    ]
    result = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert [result[doc_id].n_removed for doc_id in (1, 2, 3, 4)] == [0, 0, 0, 76]
    assert (result[4].kept_bytes, result[4].text) == (b"a\xc9\xa8b", "ab")
    assert result[3].text == rows[2][1]


def test_empty_table_and_null_text(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert remove_repeats(documents(spark, [(1, None)])).collect() == [
        (1, 0, 0, [], b"", "")
    ]


def test_sample_digests_match_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_remove_spans(rows).items()
    ]
    digests_df = queries.repeated_span_digests(spark, get_sample_dir())
    assert sorted(digests_df.collect()) == expected
    final_plan = (
        digests_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", final_plan)) == 1
