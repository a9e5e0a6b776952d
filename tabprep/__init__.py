"""tabprep: Spark-native profiling and feature preparation for messy record tables.

The package turns raw treatment-record exports into model-ready features and
reports: entity-level train/test splitting, text normalisation and fuzzy
vocabulary matching, imputation by entity and by group mode, de-duplication,
categorical and multi-label encoding, scaling, batch text embedding with PCA,
and profiles of distributions, outliers and missing data.

Every operator is a DataFrame-to-DataFrame function (or a fitted model with
``fit`` / ``transform`` / ``save`` / ``load``), so Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
