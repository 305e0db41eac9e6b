"""Preparing text for language-model training: scoring, de-duplication, secret removal, tokens, packing and search.

Operators take DataFrames (``doc_id``, ``text`` and whatever else the table holds; other columns are never read) and
return DataFrames. ``jobs`` applies each one to the tables of a folder with production settings.
"""
