"""Jobs: each reads the project tables from a folder, runs operators and
returns (and, where the job has outputs, writes) DataFrames.

Every job takes ``(spark, tables_dir, **parameters)``; the parameters default
to the values the dashboard uses.
"""
