"""Operators that turn a large text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Neither has to be unique or non-null, and other columns may have any name. Nothing else in the library depends on this
package.
"""
