"""Column expressions: grid geometry, tokenizers, mail headers, UTC calendar fields and numeric helpers."""
