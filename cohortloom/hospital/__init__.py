"""Ready-made jobs for a hospital's raw exports.

Each takes a session and the folder that holds the tables of :mod:`cohortloom.hospital.tables`, and returns a
DataFrame. A ``*_sql`` module states the results of its namesake in DuckDB SQL, as an independent check.
"""
