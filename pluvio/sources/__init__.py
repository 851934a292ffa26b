"""Inputs and outputs: stored tables, landed payloads and files, request
expansion, CSV and Parquet sinks, JDBC."""
