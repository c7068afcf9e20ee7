"""Detection of keys, tokens and passwords in text, using regex patterns and character-level randomness models."""
