"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Other
columns are ignored or passed through, and any that share a name with an output column are
overwritten. Nothing else in the library depends on this package.
"""
