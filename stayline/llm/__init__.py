"""Corpus preparation for language-model training: search, deduplication, scanning, token counting and packing.

Operators take and return DataFrames. Unless its docstring says otherwise, a document operator

* reads only ``doc_id`` and ``text``, so other columns may have any name,
* treats null text as an empty string and never truncates its input,
* returns one row per input row, including null ids, duplicate ids and duplicate rows, and no rows for empty input.

Nothing else in the library imports this package.
"""
