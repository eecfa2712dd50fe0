"""Named reports and jobs. Each takes a session and a folder of tables and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries where SQL allows.
"""
