"""Reusable DataFrame operators: keys, dimension joins, daily series, graphs."""
