"""Prepare text corpora for language models: filtering, deduplication, formatting and packing.

Each operator has its own module and works on DataFrames. ``queries`` applies them to the
stored tables. Nothing else in the library imports this package.
"""
