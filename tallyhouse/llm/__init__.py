"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and malformed UTF-8 is decoded as replacement characters;
* each text is processed in full; task memory scales with the longest text, not with the number of texts;
* a null ``doc_id`` is passed through, and duplicate rows each produce their own result;
* other columns are never read, so they cannot cause name collisions;
* empty input produces an empty result with the usual schema.
"""
