"""Operators for preparing training text at scale: cleaning, de-duplication, filtering, scoring and mixing."""
