"""End-to-end jobs and table-level entry points.

``riskscreen.plans.catalog`` holds one function per query, each taking a
Spark session and a folder of stored Parquet tables (``client_rows``,
``uploads``, ``watchlists``, ``audit_attempts``) and returning a DataFrame.
The jobs in ``riskscreen.plans.jobs`` also write their side outputs.
"""
