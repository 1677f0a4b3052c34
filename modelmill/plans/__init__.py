"""Predefined queries over the standard tables.

Each query takes a SparkSession and the directory containing the tables, and returns a DataFrame. Queries that write
tables or models use a new directory under ``spark.checkpoint.dir``; call the underlying job directly to set the
output path. The ``*_sql`` modules provide equivalent DuckDB SQL for independent validation.
"""
