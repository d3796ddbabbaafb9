"""Reusable DataFrame operators: joins, string lists, widening, layouts, CSV."""
