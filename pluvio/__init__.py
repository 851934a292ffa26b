"""Weather-station analytics on Spark.

Personal weather stations upload five-minute observations. This package turns
landed JSON responses into a typed observations table and computes the reports
built on it: daily temperature summaries beside monthly climate normals, wind
roses, daily extremes with their times, rainfall map points and short-horizon
rain labels for model training. Every report is a function from DataFrames to a
DataFrame, so it runs unchanged on any number of stations and executors.

Layout:

- ``functions``: column expressions (dates, direction bins, compass points).
- ``sources``: table loading, landed payload parsing, request expansion, JDBC,
  CSV sinks.
- ``operators``: reusable filters, joins, aggregates and window operators.
- ``plans``: the end-to-end reports, each with a ``run_*`` job that reads the
  tables from a folder.
- ``streaming``: Structured Streaming versions that keep reports current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
