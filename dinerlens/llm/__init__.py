"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents or conversations and a thin
job ``job(spark, root)`` that applies it to ``<root>/<table>.parquet``.
"""
