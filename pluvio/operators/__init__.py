"""Reusable DataFrame operators: filters, lookup joins, aggregates, chunked
window operators, orderings and set operations."""
