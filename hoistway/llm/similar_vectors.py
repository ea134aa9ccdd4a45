"""Detect near-duplicate embeddings with query-aware LSH collision counting (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides with a query
on a projection if it falls in a window centred on the query. Pairs that reach a collision threshold, calibrated to
the target recall, are verified by exact cosine similarity.

Counting is quadratic, so large label groups are first partitioned into cells by random hyperplanes, using as many
independent hash tables as the recall requires. A pair is counted only in the first cell it shares. Cells that are
still large are compared in tiles, and each tile emits link counts and a spanning forest instead of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    forall,
    posexplode,
    size,
    xxhash64,
)

from hoistway.llm.arrays import Ragged, iter_groups, mix64
from hoistway.llm.calibration import binomial_lower_bound
from hoistway.llm.components import connected_components
from hoistway.llm.frames import (
    deduplicate_by_id,
    replicate_to_tiles,
    salt,
    scratch_storage,
    with_group_aggregates,
)
from hoistway.storage.folders import stage

_VALUES_PER_COMPARISON = 1 << 19


@dataclass(frozen=True)
class RandomProjectionConfig:
    """LSH settings. ``recall`` is the probability of finding a pair at the threshold; it is higher for closer pairs."""

    cosine: float = 0.93
    recall: float = 0.999
    lines: int = 64
    window: float = 1.5
    """Half-width of the collision window, as a multiple of the distance between a pair at the threshold."""
    cell_size: int = 1024
    seed: int = 1

    @property
    def half_width(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.cosine)

    def needed_collisions(self) -> int:
        """Return the collision threshold. Counting and cell partitioning each get half the false-negative budget."""
        return binomial_lower_bound(
            self.lines, math.erf(self.window / math.sqrt(2)), (1 - self.recall) / 2
        )

    def cells(self, vectors: np.ndarray, group_size: int) -> np.ndarray:
        """Return each vector's cell in every hash table, for a label group of ``group_size`` vectors."""
        num_planes = ((group_size - 1) // self.cell_size).bit_length()
        miss_probability = 1 - (1 - math.acos(self.cosine) / math.pi) ** num_planes
        num_tables = (
            math.ceil(math.log((1 - self.recall) / 2, miss_probability))
            if miss_probability
            else 1
        )
        normals = np.random.default_rng([self.seed, 0]).standard_normal(
            (num_planes, vectors.shape[1], num_tables)
        )
        cells = np.tile(np.arange(num_tables, dtype=np.uint64), (len(vectors), 1))
        for normal in normals:
            cells = cells * 2 + (vectors @ normal > 0)
        return cells

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections on which each candidate falls in each query's window. Both must be unit vectors."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.lines, queries.shape[1])
        )
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.lines)
        )
        ranks = np.empty(len(candidates), np.min_scalar_type(2 * len(candidates)))
        for centres, projection in zip(
            directions @ queries.T, directions @ candidates.T, strict=True
        ):
            order = np.argsort(projection)
            ranks[order] = np.arange(len(projection))
            start = np.searchsorted(
                projection[order], centres - self.half_width
            ).astype(ranks.dtype)
            stop = np.searchsorted(
                projection[order], centres + self.half_width, "right"
            ).astype(ranks.dtype)
            # Ranks are unsigned, so a rank below the window start wraps around and fails the comparison.
            counts += (ranks - start[:, None] < (stop - start)[:, None]).view(np.uint8)
        return counts


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: RandomProjectionConfig = RandomProjectionConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum connected id) and ``kept`` (true for that id).

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine similarity meets the
    threshold. A vector is never linked if its label is null, if it is null, empty or all zeros, or if it has a null or
    non-finite element. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the greatest vector,
    and other columns are ignored.
    """
    columns = (
        col("vec_id").cast("long"),
        "label",
        col("embedding").cast("array<double>"),
    )
    vectors = deduplicate_by_id(embeddings.select(*columns), "vec_id", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    with scratch_storage() as materialize:
        aggregates = F.min("vec_id").alias("first"), count("*").alias("weight")
        weighted = materialize(
            with_group_aggregates(
                valid_vectors, ["label", "embedding"], "vec_id", *aggregates
            )
        )
        matches = materialize(
            _compare_vectors(
                materialize(_with_cells(weighted.filter("vec_id = first"), config)),
                config,
            )
        )
        edges = matches.select("vec_id", "root").union(
            weighted.select("vec_id", "first")
        )
        components = connected_components(edges, materialize).withColumnRenamed(
            "node", "vec_id"
        )

        partial_counts = weighted.select("first", "vec_id", "weight").unionByName(
            matches.select(col("vec_id").alias("first"), "links"),
            allowMissingColumns=True,
        )
        link_counts = with_group_aggregates(
            partial_counts, ["first"], "vec_id", F.sum("links").alias("foreign")
        ).filter("vec_id IS NOT NULL")
        joined = (
            vectors.select("vec_id")
            .join(link_counts, "vec_id", "left")
            .join(components, "vec_id", "left")
        )
        return stage(
            joined.selectExpr(
                "vec_id",
                "coalesce(weight - 1, 0) + coalesce(`foreign`, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "component_id IS NULL AS kept",
            )
        )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two, which is exact and keeps squared values in range."""
    vectors = Ragged.of_lists(batch["embedding"]).values.reshape(batch.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_cells(vectors: DataFrame, config: RandomProjectionConfig) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in iter_groups([batch.sort_by("space")], "space"):
                cells = config.cells(
                    _to_scaled_matrix(group), group["population"][0].as_py()
                )
                keys = mix64(
                    mix64(cells) + group["space"].to_numpy().view(np.uint64)[:, None]
                ).view(np.int64)
                key_lists = Ragged(
                    keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                ).to_lists()
                yield group.select(["vec_id", "weight", "embedding"]).append_column(
                    "cells", key_lists
                )

    keyed = vectors.select(
        "vec_id",
        "weight",
        "embedding",
        xxhash64("label", size("embedding")).alias("space"),
    )
    with_group_size = with_group_aggregates(
        keyed, ["space"], "vec_id", count("*").alias("population")
    )
    return with_group_size.mapInArrow(
        assign_cells,
        "vec_id long, weight long, embedding array<double>, cells array<long>",
    )


def _compare_vectors(vectors: DataFrame, config: RandomProjectionConfig) -> DataFrame:
    """Return each linked vector's ``links`` count (including exact duplicates) and component ``root`` per tile."""
    min_collisions = config.needed_collisions()

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_tile_links(tile, config, min_collisions)
            for tile in iter_groups(batches, "tile")
        )

    members = vectors.select("vec_id", posexplode("cells").alias("cutting", "cell"))
    members = with_group_aggregates(
        members, ["cell"], "vec_id", count("*").alias("size"), having=col("size") > 1
    )
    num_blocks = ceil(col("size") / (1.5 * config.cell_size))
    assignments = replicate_to_tiles(
        members, "cell", salt("vec_id", ways=num_blocks), num_blocks
    ).select("vec_id", "cutting", "tile", "side")
    tiled_vectors = (
        assignments.join(vectors, "vec_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "vec_id")
    )
    return tiled_vectors.mapInArrow(compare_tiles, "vec_id long, links long, root long")


def _compute_tile_links(
    tile: pa.RecordBatch, config: RandomProjectionConfig, min_collisions: int
) -> pa.RecordBatch:
    vec_ids, weights, sides = (
        tile[name].to_numpy() for name in ("vec_id", "weight", "side")
    )
    vectors = _to_scaled_matrix(tile)
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    queries = np.flatnonzero(sides <= 0)
    candidates = np.flatnonzero(sides >= 0)
    rows, columns = np.nonzero(
        config.collisions(unit_vectors[queries], unit_vectors[candidates])
        >= min_collisions
    )
    pairs = np.stack([queries[rows], candidates[columns]])
    pairs = pairs[:, (pairs[0] < pairs[1]) | (sides[pairs[0]] != 0)]
    for prior_cells in (
        Ragged.of_lists(tile["cells"])
        .values.reshape(tile.num_rows, -1)
        .T[: tile["cutting"][0].as_py()]
    ):
        pairs = pairs[:, prior_cells[pairs[0]] != prior_cells[pairs[1]]]

    chunks = np.array_split(
        pairs, pairs.shape[1] * vectors.shape[1] // _VALUES_PER_COMPARISON + 1, axis=1
    )
    dot_products = np.concatenate(
        [np.einsum("ij,ij->i", vectors[left], vectors[right]) for left, right in chunks]
    )
    pairs = pairs[
        :, dot_products / (norms[pairs[0]] * norms[pairs[1]]) >= config.cosine
    ]

    link_counts = np.bincount(
        pairs.ravel(), weights[pairs[::-1].ravel()], tile.num_rows
    ).astype(np.int64)
    roots = np.arange(tile.num_rows)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch(
        {"vec_id": vec_ids, "links": link_counts, "root": vec_ids[roots]}
    ).filter(link_counts > 0)
