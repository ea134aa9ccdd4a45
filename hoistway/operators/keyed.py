"""Key-based deduplication, insert and upsert helpers for idempotent loads."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct


def old(column: str) -> Column:
    """Reference a target (existing) column in the ``update`` and ``when`` arguments of ``upsert``."""
    return col(f"old.{column}")


def new(column: str) -> Column:
    """Reference a source (incoming) column in the ``update`` and ``when`` arguments of ``upsert``."""
    return col(f"new.{column}")


def overwrite_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Build an ``update`` mapping that overwrites ``columns`` with source values, including nulls."""
    return {column: new(column) for column in columns}


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_by`` values. Nulls sort first."""
    return _select_row_per_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by`` values. Non-nulls rank above nulls."""
    return _select_row_per_key(df, key, order_by, max_by)


def absent(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is not in ``target``, using null-safe equality.

    An anti join can only broadcast the target, which is the large side. Filtering it to the source keys with
    a semi join first lets Spark broadcast a small source instead and avoid shuffling the target.
    """
    join_condition = [old(column).eqNullSafe(new(column)) for column in key]
    existing_keys = (
        target.select(*key)
        .alias("old")
        .join(source.select(*key).alias("new"), join_condition, "left_semi")
    )
    return source.alias("new").join(
        existing_keys.distinct().alias("old"), join_condition, "left_anti"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update: Mapping[str, Column] | None = None,
    when: Column | None = None,
) -> DataFrame:
    """Apply SQL ``MERGE`` semantics to two DataFrames with the same columns and unique, non-null keys.

    Unmatched source rows are inserted. A matched target row gets the ``update`` expressions if ``when``
    is true, and keeps its other columns. By default the source row replaces it.
    """
    return _join_old_and_new(target, source, key, "full").select(
        *key, *_build_merge_columns(target.columns, key, update, when)
    )


def changes(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update: Mapping[str, Column] | None = None,
    when: Column | None = None,
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert or change. Target-only columns are null in inserted rows."""
    matched_target = target.join(source.select(*key), list(key), "left_semi")
    merged_cols = _build_merge_columns(source.columns, key, update, when)
    old_values = struct(
        *(old(column) for column in source.columns if column not in key)
    )
    changed = _join_old_and_new(matched_target, source, key, "right").filter(
        old("present").isNull() | (struct(*merged_cols) != old_values)
    )
    return changed.select(
        *key,
        *merged_cols,
        *(column for column in target.columns if column not in source.columns),
    )


def _join_old_and_new(
    target: DataFrame, source: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    target, source = (df.withColumn("present", lit(True)) for df in (target, source))
    return target.alias("old").join(source.alias("new"), list(key), how)


def _build_merge_columns(
    columns: Sequence[str],
    key: Sequence[str],
    update: Mapping[str, Column] | None,
    when: Column | None,
) -> list[Column]:
    value_cols = [column for column in columns if column not in key]
    update = overwrite_columns(value_cols) if update is None else update
    should_update = new("present") if when is None else new("present") & when

    def merge_column(column: str) -> Column:
        insert_case = F.when(old("present").isNull(), new(column))
        return (
            insert_case.when(should_update, update.get(column, old(column)))
            .otherwise(old(column))
            .alias(column)
        )

    return list(map(merge_column, value_cols))


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    # Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    values = struct(*(column for column in df.columns if column not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(values, struct(*order_by)).alias("row"))
        .select(*key, "row.*")
    )
