"""Metrics, chart tables, analytics and jobs built from the operators."""
