"""Corpus preparation for language model training: extraction, filtering, dedup and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Cross-document operators first apply :func:`oilwake.llm.corpus.deduplicate_by_id`. Nothing else in
the library depends on this subpackage.
"""
