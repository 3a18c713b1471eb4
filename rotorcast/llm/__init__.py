"""Text preparation for language-model training: counting, encoding, filtering, de-duplication and mixing."""
