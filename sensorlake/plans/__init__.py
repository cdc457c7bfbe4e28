"""Scheduled jobs: each takes ``(spark, base)``, reads the deployment's tables
under ``base`` and returns a DataFrame.  Jobs whose result can be stated in
SQL carry a DuckDB statement beside them, used by the tests."""
