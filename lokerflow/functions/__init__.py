"""Column -> Column parsers and the constants that fix their results."""
