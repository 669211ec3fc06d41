"""Operators for preparing training text: cleaning, deduplication, scoring and token output."""
