"""Readers for the warehouse extract and storage for tables shared between jobs."""
