"""DataFrame operators: validation, unique keys, joins, embedding, lookups and loading."""
