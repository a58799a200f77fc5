"""Structured Streaming jobs that keep tables up to date between deliveries.

A ``start_`` function takes streaming DataFrames and a sink and returns the running query; when
restarted on the same sink, it resumes from its checkpoint. A ``run_`` function streams the tables
in a folder into a scratch sink and returns the final table.
"""
