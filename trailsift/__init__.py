"""Audit account activity across hosts in large collections of Windows event logs."""
