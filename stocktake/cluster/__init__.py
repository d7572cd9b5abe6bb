"""Cluster utilities: shared checkpoint storage and data skew handling."""
