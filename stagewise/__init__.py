"""stagewise: two-stage repeated-measures trial analytics on Spark.

The package turns a raw feed of visit measurements and a study register into
per-study interim and final decisions, and analyses the run records of timing
benchmarks.  Every operator is a DataFrame transformation; the heavy lifting
is done by Spark aggregations, windows and joins, and only small per-group
summaries ever reach Python.

Subpackages:

* ``sources``   - explicit-schema table readers, moment-file parsing, sinks.
* ``functions`` - column functions (normal distribution, Student t and F
  tails, text clean-up).
* ``operators`` - generic table operators (merges, null-aware filters,
  reshaping, cohort numbering, rollups).
* ``plans``     - the analysis jobs: visit cleaning, model fitting, decisions,
  moment files and benchmark timings.
* ``streaming`` - Structured Streaming versions of the feed maintenance jobs.
"""

from stagewise.design import DEFAULT_DESIGN, Design

__all__ = ["DEFAULT_DESIGN", "Design"]
