"""dinerlens: review, photo and search analytics for a business-review site, on Spark.

The library turns raw reviews, reviewers, businesses, photos and stored vectors into
labelled training tables, features, models, evaluation tables and ranked search
results. Every job is a DataFrame plan: operators take and return DataFrames, and
fitted steps are ``pyspark.ml`` estimators and models.

Subpackages:

- ``sources``: reading and writing tables, files, manifests and snapshots.
- ``functions``: column expressions (attribute parsing, ZIP codes, tokens, vectors).
- ``operators``: DataFrame -> DataFrame building blocks (joins, labels, sampling,
  features, search, metrics, models, images).
- ``plans``: end-to-end jobs over a folder of tables, one function per job.
- ``streaming``: incremental loading of newly arriving review files.
"""

__version__ = "0.1.0"
