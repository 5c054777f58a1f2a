"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column; pages have ``page_id``,
``url`` and ``html``. Operators select only the columns they need, so extra columns cannot cause
name collisions, and an empty input gives an empty result. Nothing else in the library imports this
package.
"""
