"""airpanel: Spark-native analytics for dated readings from many locations.

The package turns raw daily air-quality readings (one row per station and
day, arriving late, repeated and revised) into cleaned daily tables, monthly
and annual rollups, rankings, trends and reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
