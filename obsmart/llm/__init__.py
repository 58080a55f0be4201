"""Prepare a text corpus for training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text``. They select only the columns they need,
so other columns may have any name. Null text is treated as empty. IDs may be null or duplicated: each input row gets
its own output row, and identical rows are handled like any other duplicate. Empty input produces an empty result.
"""
