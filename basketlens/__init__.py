"""basketlens: household purchase analytics on Spark.

The package turns three tables, ``households``, ``products`` and
``transactions`` (one row per basket line), into spend and unit breakdowns,
basket pair statistics, per-household engagement, risk, lifetime and value,
correlation reports and a gradient-boosted spend model.

Layout:

* ``sources``   reading the tables with their declared schemas, typed loads, sinks.
* ``functions`` column expressions and distributed helpers (text cleaning,
  week dates, exact quantiles, correlations).
* ``operators`` DataFrame -> DataFrame building blocks, one per analysis.
* ``plans``     jobs that read a table folder and compose operators, plus the
  multi-output dashboard and analysis jobs.
* ``streaming`` Structured Streaming versions of the incremental analyses.
"""

__all__ = ["schema"]
