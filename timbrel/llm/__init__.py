"""Operators that turn a text corpus into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators that compare
documents read it through :func:`timbrel.llm.corpus.texts_by_id`, which describes how null and
duplicate IDs are handled. No code outside this package depends on the package.
"""
