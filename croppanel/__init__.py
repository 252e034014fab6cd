"""District-by-year crop statistics on Spark.

Cleaning of delivered lines into the panel, profiling, growth measures,
late-delivery merges, streaming jobs and a catalogue of reports, all as
Spark DataFrame plans.  ``croppanel.plans.jobs`` holds one function per
query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
