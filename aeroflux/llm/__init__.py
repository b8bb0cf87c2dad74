"""Preparing text for training language models: deduplication, decontamination,
quality and privacy filters, tokenisation, and vector search, as Spark jobs."""
