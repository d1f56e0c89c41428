"""Corpus preprocessing operators for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* there is one output row per input row, including duplicates, and empty input gives empty output;
* input columns pass through unchanged, except that a result column overwrites one of the same name;
* null text is treated as an empty string.

``queries`` applies each operator to the tables of a snapshot folder. Nothing else in Carrel imports this package.
"""
