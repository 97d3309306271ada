"""prepkit: profile a table and prepare it for machine learning, on Spark.

The library is a set of plain functions from DataFrame to DataFrame:

* ``prepkit.functions``  shared column expressions (missing tests, rounding,
  numeric coercion, CSV field helpers).
* ``prepkit.operators``  profiling, distributions, outliers, missing values,
  train/test split, encoders and scalers, grouped profiles, approximations.
* ``prepkit.sources``    raw CSV exports held as lines, headered CSV files,
  the chart-data sink and the current-state snapshot table.
* ``prepkit.streaming``  incremental loading and running counts.
* ``prepkit.plans``      the track-catalogue jobs built from the operators;
  each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from prepkit.config import TrackConfig

__all__ = ["TrackConfig"]
