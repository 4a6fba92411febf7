"""Text corpus preparation for language model training: filtering, deduplication, tokenization and data layout.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` columns. Null text is
treated as empty. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""
