"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. All of them
accept empty tables and texts of any length. Extra columns are allowed under any name:
an operator that adds columns overwrites any input columns with the same name.
"""
