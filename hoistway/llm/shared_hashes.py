"""Find each document's hashes that also occur under another label, without exploding to one row per hash.

Documents are grouped into *blocks*, and the hash space is split into the same number of *shards*. Each block
deduplicates its hashes and packs them into one request row per shard. Responses preserve the request order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoistway.llm.arrays import Ragged, lengths_to_offsets, run_offsets, run_starts
from hoistway.llm.frames import salt
from hoistway.llm.integers import stable_sort

_REQUEST_SCHEMA = "shard long, block int, hashes binary, labels binary, mixed binary"
_RESPONSE_SCHEMA = "shard long, block int, mixed binary"


def find_shared_hashes(documents: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``shared``: the document's hashes that also occur under another ``label``.

    Each row needs ``doc_id``, ``size`` and ``label`` as longs, and one or more 64-bit ``hashes`` packed as binary.
    Rows with no shared hashes are dropped. ``num_blocks`` does not affect the result.
    """
    blocks = documents.select(
        "doc_id",
        "size",
        "label",
        "hashes",
        salt("doc_id", ways=num_blocks).alias("block"),
    )
    requests = blocks.groupBy("block").applyInArrow(
        lambda block: _build_requests(block, num_blocks), _REQUEST_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_requests, _RESPONSE_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        _select_shared_hashes, "doc_id long, size long, shared array<long>"
    )


def _build_requests(block: pa.Table, num_shards: int) -> pa.Table:
    """Pack a block's distinct hashes by shard, each with one of its labels and a block-local multi-label flag."""
    doc_hashes = _hashes(block)
    hashes, order = stable_sort(doc_hashes.values)
    labels = np.repeat(block["label"].to_numpy(), doc_hashes.lengths)[order]
    is_first = run_starts(hashes)
    columns = (
        hashes[is_first],
        labels[is_first],
        _flag_multi_label_runs(is_first, labels),
    )
    shard_ids = ((columns[0] >> 1) // ((1 << 63) // num_shards + 1)).view(np.int64)
    offsets = run_offsets(shard_ids)
    routing_keys = shard_ids[offsets[:-1]], pa.repeat(
        block["block"][0], len(offsets) - 1
    )
    packed = (Ragged(column, offsets).to_binary() for column in columns)
    return pa.table(
        [*routing_keys, *packed], ["shard", "block", "hashes", "labels", "mixed"]
    )


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    (hashes, order), block_flags = stable_sort(
        _hashes(questions).values
    ), Ragged.of_bytes(questions["mixed"])
    labels = Ragged.of_bytes(questions["labels"]).values.view(np.int64)[order]
    is_first = run_starts(hashes)
    is_multi_label = _scatter_run_values(
        _flag_multi_label_runs(is_first, labels, block_flags.values.view(bool)[order]),
        is_first,
        order,
    )
    return questions.select(["shard", "block"]).append_column(
        "mixed", Ragged(is_multi_label, block_flags.offsets).to_binary()
    )


def _select_shared_hashes(block: pa.Table, answers: pa.Table) -> pa.Table:
    doc_hashes = _hashes(block)
    is_multi_label = Ragged.of_bytes(answers.sort_by("shard")["mixed"]).values.view(
        bool
    )
    hashes, order = stable_sort(doc_hashes.values)
    is_shared = _scatter_run_values(is_multi_label, run_starts(hashes), order)
    shared = Ragged(
        doc_hashes.values[is_shared].view(np.int64),
        lengths_to_offsets(Ragged(is_shared, doc_hashes.offsets).sums()),
    )
    table = pa.table(
        {"doc_id": block["doc_id"], "size": block["size"], "shared": shared.to_lists()}
    )
    return table.filter(shared.lengths > 0)


def _hashes(table: pa.Table) -> Ragged:
    packed = Ragged.of_bytes(table["hashes"])
    return Ragged(packed.values.view(np.uint64), packed.offsets // 8)


def _flag_multi_label_runs(
    is_first: np.ndarray, labels: np.ndarray, is_flagged: np.ndarray | bool = False
) -> np.ndarray:
    """Flag runs with multiple labels or an element already set in ``is_flagged``. ``is_first`` marks run starts."""
    is_multi_label = np.zeros(np.count_nonzero(is_first), bool)
    is_multi_label[
        (np.cumsum(is_first) - 1)[run_starts(labels) & ~is_first | is_flagged]
    ] = True
    return is_multi_label


def _scatter_run_values(
    run_values: np.ndarray, is_first: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Expand per-run values to every element of a sorted array and restore the original order."""
    values = np.empty(len(order), run_values.dtype)
    values[order] = run_values[np.cumsum(is_first) - 1]
    return values
