"""Text corpus preparation for language model training: filtering, deduplication, packing and archives.

The operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- All input rows and columns are returned. Output columns overwrite input columns of the same name.
- Null text is treated as empty. Texts of any length are processed without truncation.
- IDs may be null or duplicated. Null IDs sort last.
- An empty input DataFrame produces an empty result.

Nothing else in the library depends on this subpackage.
"""
