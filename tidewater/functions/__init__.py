"""Column functions: tokenizing, hashing, strict parsing, text forms, codecs."""
