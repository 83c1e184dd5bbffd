"""Reusable DataFrame operators: joins, grouped measures, ranking, graphs, ratings, sketches."""
