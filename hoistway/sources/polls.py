"""Shared helpers for raw poll responses. Every decoder supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hoistway.functions import json_values

FLOOR_FEED = "floor"
WEATHER_FEED = "weather"


def is_successful_poll() -> Column:
    """Return whether the HTTP status is 2xx, or null after a network failure."""
    return col("http_status").between(200, 299)


def answered(polls: DataFrame, *feeds: str) -> DataFrame:
    """Return the successful polls for the given feeds, ready for decoding."""
    # Configure the DataFrame's session, since a micro-batch has its own.
    json_values.allow_duplicate_keys(polls.sparkSession)
    return polls.filter(col("feed").isin(*feeds) & is_successful_poll())
