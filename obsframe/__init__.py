"""obsframe: weather-observation snapshots and upper-air profiles as Spark DataFrame jobs.

The package reads the relations of a real-time observation store (station
identities, positions, series descriptions, lookup codes and three long value
tables), resolves catalog stations to the positions or senders that report for
them, matches values to named parameter rules, converts units and folds the
result into one wide row per station and time, or one profile array per
station and time for radiosonde launches.

Layout:
  sources/    reading the store (Parquet, JDBC) and station / rule text files
  functions/  column expressions: time arithmetic, rounding, C-style formatting
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      end-to-end jobs that compose the operators
  streaming/  Structured Streaming jobs that keep stored tables current
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
