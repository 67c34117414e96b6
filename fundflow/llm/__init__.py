"""Operators that turn crawled text into training data: counts, filters, dedup, archives, packing."""
