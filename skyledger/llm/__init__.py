"""Operators for preparing text corpora: cleaning, deduplication, scoring and tokenising.

Nothing else in the package imports this subpackage.
"""
