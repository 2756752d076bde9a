"""Prepare a text corpus for language-model training: filter, deduplicate, mix and shard it.

The operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, plus
``source`` where an operator requires it. Unless documented otherwise, each operator:

* returns one row per input row, including duplicates and null ids, and no rows for empty input;
* processes each text without truncation, and treats null text as an empty string;
* preserves all other input columns, but overwrites any that share a name with its outputs.
"""
