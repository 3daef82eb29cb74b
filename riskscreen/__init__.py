"""riskscreen: anti-money-laundering client screening as Spark DataFrame operators.

The library validates uploaded client files, matches clients against a country
watchlist, approves or blocks each client by ordered rules, gives each a weighted
0-100 risk score and rating, explains the score, summarises runs, writes exports
and reports, and keeps a de-duplicated audit log.  Every operator is a plain
DataFrame transformation built from Spark SQL expressions, so Catalyst and
whole-stage code generation run all row work on the executors.

Layout:

* ``riskscreen.functions`` - Column -> Column rules (parsing, scores, decisions).
* ``riskscreen.sources``   - readers and writers: client lines, uploads, the
  watchlist, the audit log and CSV exports.
* ``riskscreen.operators`` - DataFrame -> DataFrame operators (validation,
  screening, views, summaries, legacy rule sets, audit and reports).
* ``riskscreen.plans``     - end-to-end jobs and table-level entry points.
* ``riskscreen.streaming`` - Structured Streaming versions of screening,
  audit de-duplication and per-upload counts.

``python -m riskscreen`` runs the jobs and queries from the command line.
"""

from riskscreen.policy import DEFAULT_POLICY, Policy, RunInfo

__all__ = ["DEFAULT_POLICY", "Policy", "RunInfo"]
