"""Customer upsell-propensity analytics as Spark DataFrame jobs.

The package turns raw contract, billing-usage, service-contact, change-feed and
score-log tables into clean tables, profiles, model features, trained models,
exact ranking metrics and targeting lists.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole job and the work scales
with the cluster.

Sub-packages:

* ``sources``   - declared schemas, schema-checked readers, ingest and sinks.
* ``functions`` - column expressions (seeded hashing, buckets, text cleanup).
* ``operators`` - profiling, segmentation, features, splits, metrics, merges.
* ``ml``        - scaling, logistic regression, boosted trees, tuning.
* ``streaming`` - change-feed and usage-feed streaming jobs.
* ``plans``     - ready-made jobs that read a table folder and run one report.
"""

__version__ = "0.1.0"
