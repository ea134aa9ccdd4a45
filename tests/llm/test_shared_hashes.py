import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hoistway.llm.shared_hashes import find_shared_hashes
from tests.llm.corpus import make_df


def make_hashes_df(spark, rows):
    packed_rows = [
        (doc_id, len(hashes), label, np.array(hashes, np.int64).tobytes())
        for doc_id, label, hashes in rows
    ]
    return make_df(
        spark,
        packed_rows,
        doc_id=pa.int64(),
        size=pa.int64(),
        label=pa.int64(),
        hashes=pa.binary(),
    )


@pytest.mark.parametrize("ways", [1, 7])
def test_shared_hashes_match_python_reference(spark, ways):
    rng = random.Random(1)
    hash_pool = [
        -(1 << 63),
        -1,
        0,
        1,
        (1 << 63) - 1,
        *(rng.getrandbits(64) - (1 << 63) for _ in range(400)),
    ]
    rows = [
        (doc_id, doc_id % 3 - 1, rng.sample(hash_pool, rng.randint(1, 12)))
        for doc_id in range(-5, 60)
    ]
    rows += [(doc_id, 9, [77, 78]) for doc_id in range(100, 140)] + [
        (200, 8, hash_pool[:5]),
        (201, 7, [*hash_pool[:5], 78]),
    ]
    rows += [(doc_id, 6, [79]) for doc_id in range(300, 310)]
    labels_by_hash = defaultdict(set)
    for _, label, hashes in rows:
        for hash_value in hashes:
            labels_by_hash[hash_value].add(label)
    expected = [
        (doc_id, len(hashes), [h for h in hashes if len(labels_by_hash[h]) > 1])
        for doc_id, _, hashes in rows
    ]
    assert sorted(find_shared_hashes(make_hashes_df(spark, rows), ways).collect()) == [
        row for row in expected if row[2]
    ]


def test_empty_table(spark):
    assert find_shared_hashes(make_hashes_df(spark, []), 3).count() == 0
