"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
handle edge cases consistently:

- ``doc_id`` is the primary key. Rows with a null id are dropped, and duplicate ids are resolved by
  keeping the row with the lexicographically greatest text.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are only read when an operator explicitly uses them, so their names cannot collide.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
