"""Text preprocessing for language model training: filtering, deduplication, search, tokenization and packing."""
