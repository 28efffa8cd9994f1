"""Operators for preparing language-model training data.

Each module holds one operator on whole tables of documents, vectors or pages.
``queries`` applies them to a folder of Parquet tables.
"""
