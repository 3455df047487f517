"""Column expressions: parsing of raw lines, time buckets, labels and export text."""
