"""DataFrame -> DataFrame operators: rolling aggregates, ordering, sessions, joins, graphs."""
