"""Operators for preparing training text: tokenizing, deduplicating, archiving, cleaning, classifying,
packing and searching, each over whole tables."""
