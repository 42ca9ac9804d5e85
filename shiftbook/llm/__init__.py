"""Text corpus preparation for model training: filtering, deduplication, search, tokenization and packing."""
