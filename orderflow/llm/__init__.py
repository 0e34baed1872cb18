"""Preparation of language-model training text: cleaning, deduplicating, scoring and mixing documents.

Documents are rows with ``doc_id``, ``text``, ``lang`` and ``source``. Each module
holds one operator and the job that applies it to stored tables.
"""
