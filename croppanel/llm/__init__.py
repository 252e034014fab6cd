"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or web pages, and nothing outside this
package depends on it.
"""
