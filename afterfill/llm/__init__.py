"""Operators that prepare a text corpus for language model training.

Every operator takes and returns DataFrames; ``queries`` runs each one against a directory of tables. All operators
follow these conventions, in addition to those in their own docstrings:

- An operator reads only its documented columns. Other columns are ignored, regardless of their names, and are not
  returned.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Reused intermediate results are checkpointed to ``spark.checkpoint.dir``, and all randomness is derived from hashes
  of the data, so results are deterministic even after executor loss.
"""
