"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

All operators in this package follow these conventions:

- Texts are processed in full. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An input column
  with the same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
