"""LLM training data preparation: filtering, deduplication, redaction, mixing, packing, archiving and search."""
