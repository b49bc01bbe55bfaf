"""DataFrame-in, DataFrame-out building blocks of the shop's jobs.

Every operator accepts batch DataFrames and, where it is stateless, streaming
ones too.  Reference SQL stated next to an operator is written for DuckDB
over views named after the tables, and tests compare the two.
"""
