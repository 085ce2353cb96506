"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- extra columns never affect a result. When an operator returns its input columns, any with the
  same name as an output column are overwritten, and the rest pass through.
"""
