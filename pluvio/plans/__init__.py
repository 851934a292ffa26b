"""The reports. Each module holds pure DataFrame functions, ``run_*`` jobs
that read their tables from a folder, and SQL statements of the same results
used by the tests."""
