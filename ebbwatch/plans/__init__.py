"""Scheduled pipeline jobs. Each stage reads stored tables, writes and validates its outputs, and logs its status.

A stage's `run_*` function is its entry point and reads its inputs from the store. Some stages also
expose a function that takes DataFrames, for callers whose inputs are not in the store.
"""
