"""Preparing text corpora for language-model training.

Operators take and return DataFrames; ``comanda.llm.jobs`` applies them to
the tables ``documents``, ``labels`` and ``embeddings`` of a folder.  A
``documents`` row has ``doc_id``, ``text``, ``lang`` and ``source``.
"""
