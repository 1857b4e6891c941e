"""Operators that turn crawled documents into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator:

- returns one row per input row, with its output columns appended to the input columns;
- overwrites input columns that share a name with an output column, and preserves all others;
- processes texts without truncation, and treats null text as empty;
- accepts null and duplicate ids. A document is identified by the composite key of id and text, and
  duplicate documents all get the same result;
- returns an empty DataFrame with the usual output schema for empty input.
"""
