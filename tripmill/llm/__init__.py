"""Prepare text corpora for language model training: filter, deduplicate, score, mix and shard.

Documents are DataFrames with an integer `doc_id` and a `text` column. Each id maps to one text,
but duplicate rows are allowed. Nothing else in the library depends on this package.
"""
