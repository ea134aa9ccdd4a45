"""Table definitions and the Parquet store that jobs write to."""
