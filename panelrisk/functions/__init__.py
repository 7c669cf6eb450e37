"""Column expressions: text folding, header parsing, numeric coercion, ratios and statistics."""
