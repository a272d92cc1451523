"""Spark jobs for logs of learners answering test questions.

The package cleans raw answer logs, profiles correct-answer rates, derives
per-learner sequence features, encodes categories, trains and evaluates MLlib
classifiers and blends saved model predictions.  Every operator takes and
returns Spark DataFrames so that the same code runs on a laptop or a cluster.

Layout:

- ``sources``: declared-schema readers and writers for the log and prediction tables.
- ``functions``: column expressions (item id parts, calendar parts, safe ratios).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, sequence
  scans, group statistics, histograms, ranks, metrics, blending).
- ``plans``: jobs that combine operators; each job takes ``(spark, data_dir)``.
- ``streaming``: streaming and incremental (batch-merge) versions of the
  learner and tag summaries.
"""

__all__ = ["schema", "session"]
