"""DataFrame -> DataFrame operators of the screening engine.

* ``normalize`` - typing of raw client fields; which lines can be screened.
* ``validation`` - the seven file checks, the validation report and per-upload verdicts.
* ``screening`` - country lookup, factor scores, weighted score, rating, decision, explanations.
* ``views`` - status filters, name searches, the results table, breakdowns, lookups by name and position.
* ``summaries`` - run and per-upload counts, distributions, exposure and what-if tables.
* ``legacy`` - the older batch rule presets as table operators.
* ``audit`` - audit records, de-duplication, summaries, history, trend, reruns and analyst activity.
* ``reports`` - report header and summary, results and blocked-client detail as text tables.
* ``watchlist_change`` - the effect of a new watchlist version and re-screening a stored table.
* ``ranking`` - 1-based positions in a total order without a single-task window.
"""
