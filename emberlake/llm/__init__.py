"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

All operators follow these conventions; see each operator's docstring for details:

- Documents are rows with an integer ``doc_id`` and a string ``text``. Null text is treated as an empty string.
- Other columns are passed through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the same output schema.
"""
