"""Preparation of text corpora for language-model training.

Every module holds one operator on a table with the columns ``doc_id`` and
``text``: token counts, byte-pair encoding, packing, token storage, licence and
secret scans, fingerprints, near-duplicates, quality rules, toxicity, ranked
search and hard negatives (on a table of embeddings).
``jobs`` applies them to the ``documents`` table of a data folder.
"""
