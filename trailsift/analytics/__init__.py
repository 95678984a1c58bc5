"""Audit trail analytics. Each query takes flattened events and returns a DataFrame."""
