"""Text corpus preparation for language model training: extraction, filtering, mixing, packing."""
