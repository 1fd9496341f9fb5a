"""Preparing text for language-model training: filters, near-duplicates, extraction, search and packing.

Each module holds one job over whole tables as DataFrames. ``jobs`` applies them to a data folder.
A document is a row of ``doc_id`` and ``text``; rows equal in both are copies of one document.
"""
