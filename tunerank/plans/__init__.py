"""Batch jobs.

Every job takes a session and the folder of the input tables and returns a DataFrame. Jobs that store
something also take ``output_dir``; without it they write to a new folder in the shared checkpoint folder.
A module named ``*_sql`` restates the jobs beside it in plain DuckDB SQL, which the tests compare them with.
"""
