"""Streaming updates to certified lines, purchase totals and scores between the weekly Monday batch runs.

No stream uses a watermark: invoices can arrive up to a year late and must not be dropped.
"""
