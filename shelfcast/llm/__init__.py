"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (doc_id, text, lang, source, ...) and returns a
DataFrame. `jobs` applies them to a folder of tables.
"""
