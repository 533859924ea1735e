"""Spark-native analytics for product reviews.

Loads product reviews and product metadata, cleans and joins them, answers
exploratory questions, correlates features, builds text and metadata feature
vectors, and trains classifiers that flag potentially fake reviews and
classify review sentiment. Every step is a DataFrame, Spark SQL, MLlib or
Structured Streaming job, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - table scans, JSON-lines parsing, table and report sinks.
* ``functions`` - column expressions shared by many jobs (text cleaning,
  price parsing, labels, the stable train/test hash, calendar keys).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (cleaning,
  joins, aggregates, text features, models, metrics).
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming jobs over delivered JSON lines.
"""

__version__ = "0.1.0"
