"""Operators that prepare stored documents for language model training.

The operators take and return DataFrames. Nothing else in stocktake depends on this package.
"""
