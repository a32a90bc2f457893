"""DataFrame-to-DataFrame steps: flattening, keyed facts, latest rows, joins, ranking, checks and metrics."""
