"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, each
operator treats null text as empty, emits one output row per input row, returns an empty DataFrame
for empty input, passes through unused columns, and overwrites any input column with the same name
as an output column.
"""
