"""Preparing text and embeddings for language-model training, as Spark jobs.

Each module holds one operation on whole tables: deduplication (exact, by fingerprint, by
repeated passage, by embedding), filtering (quality, toxicity), main-text extraction,
tokenising, packing and sharding. :mod:`runshift.llm.jobs` applies them to a folder of
Parquet tables.
"""
