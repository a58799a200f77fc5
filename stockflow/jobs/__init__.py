"""Jobs that modify a warehouse: loads, repairs and derived table updates.

Each ``run_`` function is a dry run of a job. It creates a scratch warehouse from the tables in a
folder, applies the deliveries archived there and returns the result. The source is not modified.
"""
