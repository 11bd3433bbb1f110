"""DataFrame-to-DataFrame operators: entries, filters, aggregates, joins, rankings, sets."""
