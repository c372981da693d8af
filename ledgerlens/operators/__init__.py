"""Relational building blocks: grids, windows, rules, joins, rankings."""
