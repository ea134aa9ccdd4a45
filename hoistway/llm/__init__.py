"""Preparation of training data for language models: filtering, deduplication, tokenization and packing.

The rest of the library does not depend on this subpackage.
"""
