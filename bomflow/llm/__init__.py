"""Operators for preparing text corpora: deduplication, tokenisation, scoring, packing, sharding, search.

Nothing else in the package imports this subpackage; it can be left out of an installation.
"""
