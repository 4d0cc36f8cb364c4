"""Batch jobs that load the warehouse or export tables. All are safe to rerun.

If no warehouse or output path is given, a job writes to a new location in the shared directory.
"""
