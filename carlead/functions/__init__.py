"""Column expressions: dates, text, colours, language and package tiers."""
