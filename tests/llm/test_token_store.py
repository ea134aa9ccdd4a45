import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoistway.llm import queries, token_store
from hoistway.llm.perfect_hash import PerfectHash
from hoistway.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER_FILE = resolve_vocabulary_path("byte_bpe_50k.json")


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    offset = 0
    expected = []
    for doc_id, text in sorted(rows):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return expected


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count) * 7919 - 1000
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers(keys)) == list(
        range(count)
    )
    assert len(serialized) * 8 < 4 * count + 1000


def test_duplicate_keys_are_rejected():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([3, 3]))


def test_edge_case_long_and_duplicate_rows_round_trip_across_shards(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 30) for _ in range(100)),
    ]
    rows = list(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)],
            texts,
            strict=True,
        )
    )
    df = with_conflicting_columns(
        documents(spark, [*rows, *rows[:6], (None, "no id")]),
        "shard",
        "offset",
        "start",
        "part",
    )
    store_path = tmp_path / "store"
    token_store.write_tokens(
        df, str(store_path), TOKENIZER_FILE, 0, shard_bytes=80_000, keys_per_index=10
    )

    expected = expected_rows(rows)
    keys_df = documents(
        spark,
        [*rows, *rows, (None, None), *((doc_id, None) for doc_id in range(1000, 1500))],
    )
    assert (
        sorted(token_store.read_tokens(keys_df, str(store_path)).collect()) == expected
    )

    shard_paths = sorted(store_path.glob("shard-*.bin"))
    assert len(shard_paths) > 3
    payload = np.concatenate([np.fromfile(path, "<u2") for path in shard_paths])
    assert payload.astype("<u4").tobytes() == b"".join(row[3] for row in expected)

    store = token_store.TokenStore(str(store_path))
    assert all(
        store.get(doc_id).astype("<u4").tobytes() == ids
        for doc_id, _, _, ids in expected
    )
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1100))
    with pytest.raises(FileExistsError):
        token_store.write_tokens(df, str(store_path), TOKENIZER_FILE, 0)


def test_empty_table(spark, tmp_path):
    store_path = str(tmp_path / "store")
    token_store.write_tokens(documents(spark, []), store_path, TOKENIZER_FILE, 0)
    assert (
        token_store.read_tokens(
            token_store.read_doc_ids(spark, store_path), store_path
        ).count()
        == 0
    )
    assert token_store.TokenStore(store_path).get(1) is None


def test_sample_digests_match_library(spark):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(read_sample_rows("documents", "doc_id", "text"))
    ]
    assert (
        sorted(queries.token_store_digests(spark, get_sample_dir()).collect())
        == expected
    )
