"""Ready-to-run jobs over a directory of input tables.

Every job takes ``(spark, data_dir)``, wires sources, operators and sinks together and returns a
DataFrame. Constants ending in ``_SQL`` hold the equivalent DuckDB queries, which the tests use to
verify the job results.
"""
