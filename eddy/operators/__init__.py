"""DataFrame operators: parsers, running aggregates, windows, joins and alerts."""
