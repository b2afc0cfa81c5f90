"""Entry points for running every job and analysis on a folder of input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; ``sources.tables.InputTables`` lists
the tables. Jobs publish into a scratch folder, so the inputs are never modified. Each module has a
``<module>_sql`` counterpart with equivalent DuckDB SQL, used as an independent reference.
"""
