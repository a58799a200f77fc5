"""Reports built on the warehouse tables.

Each report is a function that takes a mapping of named tables and returns a DataFrame. Its ``run_``
wrapper takes a SparkSession and a directory holding a warehouse or plain ``<table>.parquet`` tables.
"""
