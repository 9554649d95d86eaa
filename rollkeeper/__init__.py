"""rollkeeper: a Spark engine for monthly voter-register snapshots.

It reads zipped, code-page-437 register extracts in parallel, types their
columns by rule, adds turnout scores, age bands and surname classes, and
folds each month into a type-2 slowly changing dimension (one row per
version of each voter) stored as Parquet partitioned by closing month.

Layout:

* ``functions``  column expressions (cleaning, dates, scores, classes)
* ``sources``    readers for the landed tables and the zipped deliveries
* ``operators``  DataFrame-to-DataFrame building blocks (enrich, SCD2 step,
                 diffs, households, sketches, reports)
* ``plans``      named jobs over a data folder, and the history store
* ``streaming``  Structured Streaming versions of the ingest and fold jobs
"""

from rollkeeper.config import RegisterConfig, DEFAULT_CONFIG

__all__ = ["RegisterConfig", "DEFAULT_CONFIG"]
