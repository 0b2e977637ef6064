"""Operators that prepare text for training language models: fingerprints, deduplication,
decontamination, quality and toxicity scores, source mixing and token files.

Each module holds one operator with its own general interface; ``jobs`` applies them to
stored tables.
"""
