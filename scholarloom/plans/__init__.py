"""Batch jobs. Each takes a session and the folder of input tables, and returns its result as a DataFrame.

Jobs that write tables also take an ``output`` folder; without one they write to scratch space that lasts as long as
the session. A ``*_sql`` module states the results of its neighbour in DuckDB SQL, for the tests to compare with.
"""
