"""Reusable DataFrame operators: filters, joins, aggregates, windows and
reshaping steps that the jobs compose."""
