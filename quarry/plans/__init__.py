"""The jobs, one module per domain.

Each job is a function of ``(spark, folder)`` reading ``{folder}/{table}.parquet``
and returning a DataFrame, built on a function of DataFrames that can be used
on its own.  Most jobs have a DuckDB statement of the same result beside them.
"""
