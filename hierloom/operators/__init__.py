"""DataFrame-to-DataFrame operators: quality rules, tree walks, joins and summaries."""
