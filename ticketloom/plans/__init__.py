"""Runnable jobs, composed from the sources and operators.

Every job is a function of `(spark, data_dir)` that returns its main result. Input tables may be Parquet, CSV with
a header or JSON, and are always read with an explicit schema (see `sources.tables`). Jobs that write files also
take `output_dir`; if it is omitted, they write to a temporary directory that lasts as long as the application.
A `*_sql` module next to a job module contains the DuckDB SQL reference implementation that the tests compare against.
"""
