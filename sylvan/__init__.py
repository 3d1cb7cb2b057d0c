"""sylvan: staggered-rollout impact studies on Spark.

The library measures how an intervention that reaches places at different
times (here: street-tree planting reaching census tracts) changes an outcome
recorded at located points (here: crime complaints).  Everything is a
function from DataFrames to DataFrames:

* ``sylvan.sources``   fixed-schema readers and writers (Parquet tables, CSV,
  saved GeoJSON and survey responses, shapefile folders).
* ``sylvan.functions`` Column expressions: id cleaning, parsing, labels,
  geodesy (UTM projection, centroids, point-in-polygon, distances) and the
  Student-t tail used by the balance tests.
* ``sylvan.operators`` the study's building blocks: ingest rules, grid-indexed
  spatial joins, the balanced panel, the two-stage event study, covariate
  balance and descriptive tables.
* ``sylvan.plans``     named end-to-end jobs that read a folder of tables.
* ``sylvan.streaming`` the same counts kept current over arriving complaints.
"""

from sylvan.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
