"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this subpackage. All operators follow the same conventions:

- Operators that add columns preserve the input columns, overwriting any that share a name with an added column.
  Temporary columns are isolated from the input columns, so no other name can collide.
- Empty input produces an empty result with the usual schema.
- Results don't depend on partitioning or task retries. Intermediate tables are written to `spark.checkpoint.dir`.
"""
