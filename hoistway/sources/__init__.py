"""Readers for stored tables, and decoders for raw poll responses and import files."""
