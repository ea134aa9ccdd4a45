"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows in which all of the decoded ``columns`` are non-null.

    Spark would push a plain filter below the decoding projection and decode everything twice. Passing the
    columns through a generator blocks predicate pushdown for this filter and any later filter on them.
    """
    other_columns = [column for column in df.columns if column not in columns]
    barrier_df = df.select(*other_columns, inline(array(struct(*columns))))
    return barrier_df.dropna(subset=columns).select(*df.columns)
