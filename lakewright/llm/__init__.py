"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise,
they preserve all input rows and columns and append their result columns, replacing any input column
of the same name. No other part of the library depends on this package.
"""
