"""Data quality checks for the outputs of each stage."""
