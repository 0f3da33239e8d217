"""Named queries, each of which composes sources, operators and jobs and returns a DataFrame.

A query takes a SparkSession and an input path, which is the warehouse directory unless the
parameter name indicates otherwise. Queries that persist tables take ``output``, the store location,
which defaults to a new scratch directory. The CLI exposes every query under its function name.
"""
