"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

All operators follow these conventions, and each documents its own additional edge cases:

- Input rows and columns are preserved. An input column with the same name as an output column is overwritten;
  all other columns pass through unchanged.
- Null text is treated as an empty string. Texts are always processed in full.
- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Ids are integers and may be null or duplicated. A *document* is a distinct (id, text) pair, so duplicate rows
  count as one document and get the same result. Documents with a null id sort last.
"""
