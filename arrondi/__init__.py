"""arrondi: property-price analytics on Spark.

Cleans published property-sale lines, enriches them with calendar, clustering and
transit-proximity features through distributed spatial joins, rolls them up into
postal-code x month panels, fits and tunes tree ensembles of price per square metre
with time-ordered validation, and reports prediction errors by zone, period and model.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst plans and distributes it.

Subpackages:

* ``functions``  -- scalar column expressions (unit price, calendar parts, distances, rounding).
* ``sources``    -- declared schemas, table readers and writers, CSV export, model bundles.
* ``operators``  -- cleaning, profiling, quantiles, spatial joins, clustering, splits,
  station statistics, panels, evaluation reports and saved-forest scoring.
* ``models``     -- preprocessing, regression trees, forests, boosting and tuning.
* ``plans``      -- end-to-end jobs over a folder of tables, one function per job.
* ``streaming``  -- incremental ingestion, upserts and running aggregates over arriving extracts.
"""

__version__ = "0.1.0"
