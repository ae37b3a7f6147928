"""Relational, graph and table operators shared by the plans."""
