"""Relational operators shared by the jobs: reshaping, joins, aggregations, keys and sketches."""
