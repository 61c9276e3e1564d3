"""Text operators for preparing language-model training data.

One module per operator; ``queries`` applies each of them to whole tables.
Tables are DataFrames with at least the columns ``doc_id`` and ``text``;
further columns are ignored.
"""
