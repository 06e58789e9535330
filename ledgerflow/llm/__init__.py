"""Operators that prepare training text: cleaning, deduplication, selection and packing."""
