"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and store.

The rest of the library does not depend on this package. Unless an operator documents otherwise:

- Null texts are treated as empty, and texts are never truncated. A task processes text in batches
  of a few megabytes, or a single text if it exceeds the batch size.
- Duplicate rows are treated as separate documents, and empty input produces empty output.
- Columns that an operator does not use are ignored or passed through, regardless of their names.
  An output column overwrites an input column of the same name.
"""
