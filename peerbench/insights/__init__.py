"""Analyses on top of the mart, for leadership, the curriculum committee and advisers."""
