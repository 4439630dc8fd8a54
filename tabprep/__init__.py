"""tabprep: batch tabular data preparation and modelling on Spark.

Operators are plain functions from DataFrames to DataFrames, built from
Spark's own expressions so that Catalyst can prune, push down and fuse them.

- ``tabprep.sources``   scans, sinks, keyed layouts and working folders
- ``tabprep.functions`` column expressions shared by the operators
- ``tabprep.operators`` cleaning, enrichment, profiling, sampling, features, models
- ``tabprep.plans``     end-to-end jobs that compose the operators over named tables
- ``tabprep.streaming`` the continuously maintained keyed order table
"""

__version__ = "0.1.0"
