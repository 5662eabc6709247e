"""Reusable relational building blocks: versions, intervals, sheets, ranking, graphs."""
