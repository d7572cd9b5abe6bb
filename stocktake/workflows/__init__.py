"""Batch jobs that run operators and plans and save the results to a store."""
