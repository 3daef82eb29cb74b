"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each query's statement lives in ``sql/<query>.sql`` beside this module and may
use the shared steps of ``sql/_prelude.sql`` (client lines de-duplicated and
typed, the current watchlist, screening under the default policy and under
each accepted upload's own thresholds, the de-duplicated audit log).  The SQL
is written for clarity, not for scale; it serves as an independent statement
of the results that tests compare the Spark queries with.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def expected_sql(name: str) -> str:
    """The complete statement for ``name``: shared steps, then the query's own SELECT."""
    prelude = (SQL_DIR / "_prelude.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{prelude}\nSELECT * FROM (\n{body}\n) AS result\n"
