"""Spark ETL jobs and analytics for a travel application's data warehouse.

Jobs and reports take a Spark session and a source: a directory of Parquet tables, a
``JdbcSource``, or a mapping of table names to DataFrames.
"""

__version__ = "0.1.0"
