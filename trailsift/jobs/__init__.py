"""Batch jobs that write reports and tables to an output directory."""
