"""Reusable DataFrame operators: windows, joins, sequences, checks and analytics."""
