"""Means, rounding, lenient number parsing and a correlation that never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, signum, stddev_pop, try_divide, when

INTEGER_TEXT = r"^\s*[+-]?\d+\s*\z"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?\s*\z"

# Floating-point sums depend on summation order. Treat differences this small as rounding error.
FLOAT_TOLERANCE = 1e-11


def round_mean(mean: Column, digits: int) -> Column:
    """Round a mean or sum of doubles half away from zero, with the same result regardless of partitioning."""
    # Adding 0.0 normalizes negative zero.
    return F.round(mean + signum(mean) * FLOAT_TOLERANCE, digits) + 0.0


def mean_below(mean: Column, threshold: float) -> Column:
    """Check whether ``mean`` is below ``threshold`` by more than the floating-point tolerance."""
    return mean < threshold - FLOAT_TOLERANCE


def partial_mean_aggs(value: Column, name: str) -> list[Column]:
    """Return partial aggregates ``<name>_sum`` and ``<name>_count`` for computing the mean at a coarser grain."""
    return [F.sum(value).alias(f"{name}_sum"), count(value).alias(f"{name}_count")]


def merge_partial_means(name: str) -> Column:
    """Aggregate the ``partial_mean_aggs`` columns for ``name`` into an overall mean, or null if there are no values."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal string. Unlike a cast, this returns null for ``NaN``, ``inf`` and ``1d``."""
    return when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into Pearson's r. Return null for fewer than two pairs or a constant column."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
