"""Operators for preparing text corpora: deduplication, language, quality,
toxicity, decontamination, mixing, page extraction, vector search and chat."""
