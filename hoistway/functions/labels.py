"""Threshold bands and display labels."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

HIGH_IS_BAD = ("ok", "warning", "critical")
LOW_IS_BAD = ("critical", "warning", "ok")


def band_number(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the 1-based band of ``value``, where band 1 is below the first threshold. Nulls propagate."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), lit(1))


def status_band(
    value: Column, thresholds: Sequence[float], names: Sequence[str] = HIGH_IS_BAD
) -> Column:
    """Return the name of the band containing ``value``. Lower bounds are inclusive."""
    band = band_number(value, thresholds)
    return coalesce(
        *(when(band == number, name) for number, name in enumerate(names, 1))
    )


def first_match(name: Column, rules: Iterable[tuple[str, object]]) -> Column:
    """Return the value of the first ``(text, value)`` rule whose text is a substring of ``name``, or null."""
    return coalesce(
        *(when(name.contains(text), lit(value)) for text, value in rules), lit(None)
    )


def short_label(name: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Return a lift's chart label from the first matching rule, falling back to its full name."""
    return coalesce(first_match(name, rules), name)


def floor_label(floor: Column) -> Column:
    return coalesce(floor.cast("string"), lit("?"))
