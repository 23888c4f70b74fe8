"""LLM training data preparation: filtering, deduplication, mixing, tokenising and archiving.

This package depends on the library's shared helpers, and nothing else in the library imports it.
`queries` applies each operator to the tables in a data directory.
"""
