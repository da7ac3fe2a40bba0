"""Text corpus preparation for language model training: scoring, deduplication, mixing, packing and archiving.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, they
all handle edge cases the same way:

* Null text is treated as empty, and long text is never truncated.
* Null and duplicate ``doc_id`` values are preserved: every input row gets its own result.
* Empty input produces an empty result with the usual schema.
* Reports ignore extra columns. Filters pass them through unchanged, regardless of their names.

Intermediate tables are written to the shared directory in ``spark.checkpoint.dir``, so jobs survive executor loss.
Nothing else in the library imports this subpackage.
"""
