"""Reusable DataFrame operators: joins, hierarchy, history, intervals, graphs."""
