"""Predefined queries over a snapshot, each a function of ``(spark, data_dir)``.

A plan binds a job or an analysis to a snapshot's tables and to default settings. Where DuckDB can
express the same query, the equivalent SQL is defined next to the plan and tests compare the results.
"""
