"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, so duplicate rows produce identical results;
* other columns pass through, except that an output column overwrites one of the same name;
* empty input produces an empty result with the same output schema.

See ``README.md`` in this directory for an overview.
"""
