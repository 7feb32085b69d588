"""stridelake: training-activity analytics on Spark DataFrames.

The library turns raw fitness-service exports and calendar listings for many
athletes into annual reviews, year-over-year comparisons, population reports
and an idempotent session sync, all as Spark jobs keyed by athlete.

Layout:

* ``sources``   -- declared schemas and readers/writers for the raw tables.
* ``functions`` -- column expressions shared by the operators (sport labels,
  wall-clock arithmetic, change labels).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
