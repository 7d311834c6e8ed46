"""Preparation of language-model training text: archives, cleaning,
deduplication, decontamination, tokens."""
