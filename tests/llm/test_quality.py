import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.llm import kneser_ney, quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
    words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), lang=pa.string(), text=pa.string())


def get_quality_verdicts(spark, texts):
    """Return the quality verdicts for ``(lang, text)`` pairs in input order."""
    return sorted(
        quality.evaluate_quality(
            documents(spark, [(i, *row) for i, row in enumerate(texts)])
        ).collect()
    )


def generate_gibberish(rng, n_words):
    """Generate synthetic text from random six-letter words."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    )


def compute_reference_counts(text):
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def build_reference_kneser_ney(texts, order, without=None):
    """Build a dictionary-based interpolated modified Kneser-Ney model and return its perplexity function.

    The text at index ``without`` is held out and contributes only to the discounts and vocabulary size.
    """

    def extract_ngrams(text):
        tokens = [("begin",)] * (order - 1) + WORD.findall(text or "") + [("end",)]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    def count_ngrams(texts):
        counts_by_order = [
            Counter(ngram for text in texts for ngram in extract_ngrams(text))
        ]
        while len(counts_by_order) < order:
            counts_by_order.append(Counter(ngram[1:] for ngram in counts_by_order[-1]))
        return counts_by_order

    vocab_size = len(count_ngrams(texts)[-1]) + 1
    discounted = defaultdict(float)
    totals = defaultdict(float)
    backoff_mass = defaultdict(float)
    for full_counts, counts in zip(
        count_ngrams(texts),
        count_ngrams(text for i, text in enumerate(texts) if i != without),
    ):
        n = Counter(full_counts.values())
        for ngram, count in counts.items():
            k = min(count, 3)
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1]
                else 0
            )
            discount = estimate if 0 < estimate < k else k / 2
            discounted[ngram] = count - discount
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discount

    def probability(ngram):
        p_lower = probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        return (
            (discounted[ngram] + backoff_mass[ngram[:-1]] * p_lower)
            / totals[ngram[:-1]]
            if totals[ngram[:-1]]
            else p_lower
        )

    def count_tokens(text):
        return 1 + sum(
            bool(re.search("[a-zA-Z0-9]|[^\0-\x7f]", word))
            for word in WORD.findall(text or "")
        )

    return lambda text: math.exp(
        -sum(math.log(probability(ngram)) for ngram in extract_ngrams(text))
        / count_tokens(text)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "b ", "a", "é#", "\n", "\r\n", " ", " "]),
            max_size=30,
        ).map("".join)
    )
)
def test_text_counts_match_reference(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    assert list(zip(*quality.compute_text_counts(pa.array(texts)).values())) == list(
        map(compute_reference_counts, texts)
    )


def test_perplexity_matches_reference_with_and_without_broadcast(spark):
    rng = random.Random(1)
    texts_by_lang = {
        "xx": [generate_text(rng, 60) for _ in range(20)],
        None: EDGE_CASE_TEXTS,
        "new": [],
    }
    train_rows = [
        (lang, text) for lang, texts in texts_by_lang.items() for text in texts
    ]
    rows = [
        (i, *row)
        for i, row in enumerate(
            [*train_rows, ("xx", generate_text(rng, 40)), ("xx", "字"), ("new", "ka")]
        )
    ]
    model = kneser_ney.fit(documents(spark, rows[: len(train_rows)]), order=4)
    keys = [key for shard in sorted(model.shards.collect()) for key in shard["keys"]]
    assert keys == sorted(set(keys))
    reference_models = {
        lang: build_reference_kneser_ney(texts, 4)
        for lang, texts in texts_by_lang.items()
    }
    expected = pytest.approx(
        [reference_models[lang](text) for _, lang, text in rows], rel=1e-5
    )
    for threshold in (0, 1 << 30):
        scored_df = kneser_ney.score(
            documents(spark, rows), model, broadcast_bytes=threshold
        )
        assert [row.perplexity for row in sorted(scored_df.collect())] == expected


def test_perplexity_bands_are_computed_per_language(spark):
    rng = random.Random(1)

    def generate_noise():
        return " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)
        )

    clean = [("xx", generate_text(rng, 100)) for _ in range(150)] + [
        ("xx", generate_text(rng, 400_000))
    ]
    clean += [
        ("yy", " ".join(f"of {word} the" for word in generate_noise().split()))
        for _ in range(25)
    ]
    clean += [(None, generate_noise()) for _ in range(25)] + [
        ("rare", generate_noise())
    ]
    # Long enough that a model trained on so few documents cannot memorize it.
    garbled = " ".join(
        f"{rng.choice('A1.,#')}{word}{rng.choice('A1.,#é')}"
        for word in words(rng, 9000)
    )
    outliers = [
        ("xx", generate_noise()),
        ("xx", " ".join(f"{word}##" for word in words(rng, 100))),
        ("yy", garbled),
    ]
    base_failures = [
        ("xx", text)
        for text in (*EDGE_CASE_TEXTS, generate_text(rng, 49), "ka lo mi " * 30)
    ]
    rows = [(i, *row) for i, row in enumerate(clean + outliers + base_failures)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, *clean[1])]),
        "kept",
        "language",
        "perplexity",
    )
    verdicts = Counter(
        (row.doc_id, row.base_failed, row.kept)
        for row in quality.evaluate_quality(docs_df).collect()
    )
    expected = [
        (doc_id, doc_id >= len(clean + outliers), doc_id < len(clean))
        for doc_id in (0, *range(len(rows)))
    ]
    assert verdicts == Counter([*expected, (None, False, True)])


def test_large_duplicate_group_does_not_affect_other_verdicts(spark):
    rng = random.Random(1)
    clean = [generate_text(rng, 100) for _ in range(150)]
    junk = [" ".join(f"{word}##" for word in words(rng, 100)) for _ in range(3)]

    def make_near_duplicate(text):
        tokens = text.split()
        tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
        return " ".join(tokens)

    groups = {
        "no copies": [],
        "a third exact": [clean[0]] * 75,
        "a third near": [make_near_duplicate(clean[0]) for _ in range(75)],
        "mostly exact": [clean[0]] * 900,
        "mostly near": [make_near_duplicate(clean[0]) for _ in range(900)],
    }
    texts = [
        (lang, text)
        for lang, duplicates in groups.items()
        for text in (*clean, *junk, *duplicates)
    ]
    verdicts_df = quality.evaluate_quality(
        documents(spark, [(i, *row) for i, row in enumerate(texts)])
    )
    rejected_ids = {row.doc_id for row in verdicts_df.filter("NOT kept").collect()}
    assert rejected_ids == {i for i, (_, text) in enumerate(texts) if text in junk}


def test_leave_one_out_perplexity_matches_reference(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 60) for _ in range(20)] + [
        "ka | lo | ka | lo |",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, [(i, "xx", text) for i, text in enumerate(texts)])
    model = kneser_ney.fit(docs_df)
    expected = pytest.approx(
        [
            build_reference_kneser_ney(texts, 3, without=i)(text)
            for i, text in enumerate(texts)
        ]
    )
    for threshold in (0, 1 << 30):
        scored_df = kneser_ney.score(
            docs_df, model, broadcast_bytes=threshold, leave_out=True
        )
        assert [row.perplexity for row in sorted(scored_df.collect())] == expected


def test_gibberish_and_shuffled_rare_words_exceed_perplexity_band(spark):
    rng = random.Random(1)
    # Synthetic language: each word has a frequency below 0.1% and only four possible successors.
    vocab = generate_gibberish(rng, 2000).split()
    successors = {word: rng.sample(vocab, 4) for word in vocab}

    def random_walk():
        tokens = [rng.choice(vocab)]
        while len(tokens) < 150:
            tokens.append(rng.choice(successors[tokens[-1]]))
        return tokens

    clean = [" ".join(random_walk()) for _ in range(400)]
    junk = [generate_gibberish(rng, 150) for _ in range(5)] + [
        " ".join(rng.sample(random_walk(), 150)) for _ in range(5)
    ]
    verdicts = get_quality_verdicts(spark, [("xx", text) for text in clean + junk])
    assert all(row.kept for row in verdicts[:400])
    assert all(row.perplexity > row.highest and not row.kept for row in verdicts[400:])


def test_low_resource_language_is_unaffected_by_dominant_language(spark):
    rng = random.Random(1)
    texts = [
        ("small", " ".join(f"w{rng.randrange(400)}" for _ in range(60)))
        for _ in range(25)
    ]
    isolated = get_quality_verdicts(spark, texts)
    mixed = get_quality_verdicts(
        spark, texts + [("huge", f"{n} " * 800_000) for n in range(10)]
    )[:25]
    assert [row.perplexity for row in mixed] == pytest.approx(
        [row.perplexity for row in isolated], rel=1e-9
    )
    assert [row.kept for row in mixed] == [row.kept for row in isolated]


def test_rejects_gibberish_in_languages_with_few_documents(spark):
    rng = random.Random(1)
    clean = [" ".join(f"w{rng.randrange(60)}" for _ in range(100)) for _ in range(20)]
    junk = generate_gibberish(rng, 100)
    texts = [
        (f"of {size}", text)
        for size in (9, 18, 19, 20)
        for text in (*clean[:size], junk)
    ]
    verdicts = get_quality_verdicts(spark, [*texts, ("alone", clean[0])])
    assert [row.kept for row in verdicts] == [text != junk for _, text in texts] + [
        True
    ]
    assert all(row.lowest < row.highest for row in verdicts)


def test_rejects_distinct_gibberish_making_up_one_third_of_corpus(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 100) for _ in range(200)] + [
        generate_gibberish(rng, 100) for _ in range(100)
    ]
    assert [
        row.kept
        for row in get_quality_verdicts(spark, [("xx", text) for text in texts])
    ] == [True] * 200 + [False] * 100


def test_perplexity_band_width_is_capped(spark):
    scored_df = make_df(
        spark,
        [("xx", 2.0**power) for power in range(21)],
        lang=pa.string(),
        perplexity=pa.float64(),
    )
    (band,) = quality.compute_language_bands(
        scored_df, quality.PerplexityBandConfig()
    ).collect()
    assert (band.lowest, band.highest) == pytest.approx(
        (1024 / 3, 1024 * 4.5), rel=1e-3
    )


def test_rejects_templated_spam_with_random_filler(spark):
    rng = random.Random(1)
    template = rng.choices(
        ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "an", "chi", "pel", "ü", "dra"],
        k=60,
    )

    def generate_spam():
        # Synthetic spam: no two texts share a word 5-gram, so they are not near-duplicates.
        return " ".join(
            f"{' '.join(template[i : i + 4])} {generate_gibberish(rng, 1)}"
            for i in range(0, 60, 4)
        )

    texts = [generate_text(rng, 100) for _ in range(200)] + [
        generate_spam() for _ in range(100)
    ]
    assert [
        row.kept
        for row in get_quality_verdicts(spark, [("xx", text) for text in texts])
    ] == [True] * 200 + [False] * 100


def test_empty_table(spark):
    assert quality.evaluate_quality(documents(spark, [])).count() == 0


def test_sample_verdicts_agree_with_labels(spark):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, get_sample_dir()).collect()
    }
    assert all(
        verdicts[doc_id][1:6] == compute_reference_counts(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
    kept_by_label = defaultdict(list)
    for doc_id, label in read_sample_rows("labels", "doc_id", "quality"):
        if not verdicts[doc_id].base_failed:
            kept_by_label[label].append(verdicts[doc_id].kept)
    assert sum(kept_by_label[1]) > 0.98 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.25 * len(kept_by_label[0])


def test_input_without_duplicates_is_scanned_at_most_four_times(spark):
    rng = random.Random(1)
    rows_read = spark.sparkContext.accumulator(0)
    docs_df = documents(
        spark, [(doc_id, "xx", generate_text(rng, 60)) for doc_id in range(20)]
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        quality.evaluate_quality(docs_df.mapInArrow(count_rows, docs_df.schema)).count()
        == 20
    )
    assert rows_read.value <= 4 * 20
