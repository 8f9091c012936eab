"""Relational operators composed from DataFrame calls: joins, aggregates, latest-per-key,
set operations and ordering."""
