"""Filter overlap analysis: the rows each filter removes in every ordering, and its Shapley share of total removals.

Each document is evaluated once, and Spark counts the documents for each combination of failed filters. This small
aggregate determines what every *coalition* (set of filters) removes. A step in an ordering removes the difference
between the coalitions after and before it. Shapley values are the additive shares that best fit all coalitions under
the Shapley kernel and sum to the total (Charnes, Golany, Keane and Rousseau, 1988). They are computed with exact
rational arithmetic.

Sets of filters are represented as bitmasks throughout, with the first filter as the least significant bit.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count_if,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from hoistway.llm.frames import raw_bytes, to_valid_utf8, with_group_aggregates
from hoistway.storage.folders import stage

# Each part produces one row per step of every ordering, which is 35,280 rows at this limit.
MAX_FILTERS = 7

_WORD = r"[^\x20\x09-\x0D]+"
_STEP_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part_col: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``fail_conditions`` maps each filter's name to the condition under which it removes a row; null counts as passing.
    An ordering is labeled with its concatenated filter names. Metrics are computed per part:

    * ``kept``: rows remaining after this step, and ``removed``: rows removed by this step;
    * ``redundant``: rows that fail this filter but were removed earlier, and ``unique_fails``: rows that fail only it;
    * one column per entry in ``loss_conditions``: rows removed by this step that meet that condition;
    * ``shapley``: this filter's ``removed``, summed over all orderings.

    Every row is counted, including duplicates. A null part becomes the empty string. Empty input yields no rows.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
    filter_names = list(fail_conditions)
    metric_conditions = {"removed": lit(True), **(loss_conditions or {})}
    metric_names = list(metric_conditions)
    count_columns = [*_STEP_COUNT_COLUMNS, *metric_names[1:], "shapley"]

    def audit_part(combinations: pa.Table) -> pa.Table:
        metric_counts = {name: combinations[name].to_numpy() for name in metric_names}
        steps = _steps(filter_names, combinations["failed"].to_numpy(), metric_counts)
        columns = {
            name: steps[name].ravel()
            for name in ("filter_order", "step", *count_columns)
        }
        return pa.table(
            {"part": pa.repeat(combinations["part"][0], steps["step"].size), **columns}
        )

    failure_mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    flagged_df = df.select(
        coalesce(part_col.cast("string"), lit("")).alias("part"),
        failure_mask.alias("failed"),
        *(condition.alias(name) for name, condition in metric_conditions.items()),
    )
    combinations_df = flagged_df.groupBy("part", "failed").agg(
        *(count_if(name).alias(name) for name in metric_conditions)
    )
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{name} long" for name in count_columns
    )
    return combinations_df.groupBy("part").applyInArrow(audit_part, schema)


def extract_text_features(documents: DataFrame, *carried: str) -> DataFrame:
    """Return the features used by common filters, with ``doc_id`` and the ``carried`` columns. Others are ignored.

    ``n_words`` and ``n_distinct_words`` count tokens separated by ASCII whitespace, without normalization.
    ``n_chars`` counts code points and ``n_capitals`` the letters A to Z. ``has_markup`` checks for any of ``#$%&*|``.
    ``is_copy`` is true if a document with a smaller ID has the same text. A row with a null ID is never treated as a
    duplicate or as an original.

    Null text is treated as empty, and long text is not truncated. Every input row produces one output row. Digests are
    shuffled instead of text, and large groups of duplicates are spread across tasks to avoid skew.
    """
    texts_df = documents.select(
        "doc_id",
        *carried,
        to_valid_utf8("text"),
        unhex(sha2(raw_bytes("text"), 256)).alias("digest"),
    )
    features_df = texts_df.withColumn(
        "words", regexp_extract_all("text", lit(_WORD), 0)
    ).select(
        "doc_id",
        *carried,
        "digest",
        F.size("words").cast("long").alias("n_words"),
        F.size(array_distinct("words")).cast("long").alias("n_distinct_words"),
        length("text").cast("long").alias("n_chars"),
        length(regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.col("text").rlike("[#$%&*|]").alias("has_markup"),
    )
    with_first_id_df = with_group_aggregates(
        stage(features_df), ["digest"], "doc_id", F.min("doc_id").alias("first_id")
    )
    is_duplicate = coalesce(F.col("doc_id") > F.col("first_id"), lit(False))
    return with_first_id_df.withColumn("is_copy", is_duplicate).drop(
        "digest", "first_id"
    )


def coalition_removals(
    filters: int, failure_masks: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the number of rows each coalition removes, given the row ``counts`` for each of ``failure_masks``."""
    return (np.arange(1 << filters)[:, None] & failure_masks != 0) @ counts


def shapley_values(removals: Sequence[int]) -> list[Fraction]:
    """Compute each filter's exact Shapley value from the removal counts of all coalitions."""
    num_filters = len(removals).bit_length() - 1
    weights = _shapley_kernel_weights(num_filters)
    filter_bits = [1 << i for i in range(num_filters)]

    def build_normal_equation(bit: int) -> list[Fraction]:
        filter_weights = {
            coalition: weight
            for coalition, weight in weights.items()
            if coalition & bit
        }
        coefficients = [
            sum(
                weight
                for coalition, weight in filter_weights.items()
                if coalition & other_bit
            )
            for other_bit in filter_bits
        ]
        return [
            *coefficients,
            1,
            sum(
                weight * removals[coalition]
                for coalition, weight in filter_weights.items()
            ),
        ]

    # The last unknown is the Lagrange multiplier for the efficiency constraint: values must sum to the total removed.
    efficiency_constraint = [*[1] * num_filters, 0, removals[-1]]
    return _solve_linear_system(
        [*map(build_normal_equation, filter_bits), efficiency_constraint]
    )[:num_filters]


def _steps(
    filter_names: Sequence[str],
    failure_masks: np.ndarray,
    metric_counts: Mapping[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Compute the output columns for one part, each with one value per ordering and step."""
    removals = {
        name: coalition_removals(len(filter_names), failure_masks, counts)
        for name, counts in metric_counts.items()
    }
    removed = removals["removed"]
    full_mask = (1 << len(filter_names)) - 1
    orderings = np.array(list(permutations(range(len(filter_names)))))
    step_masks = 1 << orderings
    cumulative_masks = step_masks.cumsum(axis=1)
    marginal_removals = {
        name: values[cumulative_masks] - values[cumulative_masks - step_masks]
        for name, values in removals.items()
    }
    shapley_totals = np.array(
        [
            int(value * factorial(len(filter_names)))
            for value in shapley_values(removed.tolist())
        ]
    )
    return {
        "filter_order": np.repeat(
            ["".join(ordering) for ordering in permutations(filter_names)],
            len(filter_names),
        ),
        "step": np.tile(
            np.arange(1, len(filter_names) + 1, dtype=np.int32), len(orderings)
        ),
        "kept": metric_counts["removed"].sum() - removed[cumulative_masks],
        "redundant": removed[step_masks] - marginal_removals["removed"],
        "unique_fails": removed[full_mask] - removed[full_mask - step_masks],
        "shapley": shapley_totals[orderings],
        **marginal_removals,
    }


@cache
def _shapley_kernel_weights(filters: int) -> dict[int, Fraction]:
    """Return each coalition's kernel weight, excluding the empty and full coalitions, which must be fitted exactly."""
    sizes = {
        coalition: coalition.bit_count() for coalition in range(1, (1 << filters) - 1)
    }
    return {
        coalition: Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        for coalition, size in sizes.items()
    }


def _solve_linear_system(
    augmented_matrix: Sequence[Sequence[Fraction | int]],
) -> list[Fraction]:
    """Solve a linear system by Gauss-Jordan elimination. Each row ends with its right-hand side."""
    rows = [list(map(Fraction, equation)) for equation in augmented_matrix]
    for col in range(len(rows)):
        pivot_row = rows.pop(next(i for i in range(col, len(rows)) if rows[i][col]))
        pivot_row = [value / pivot_row[col] for value in pivot_row]
        rows = [
            [
                value - row[col] * pivot_value
                for value, pivot_value in zip(row, pivot_row, strict=True)
            ]
            for row in rows
        ]
        rows.insert(col, pivot_row)
    return [row[-1] for row in rows]
