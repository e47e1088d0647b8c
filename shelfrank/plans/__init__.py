"""Whole jobs: each reads the tables of a data folder and returns a DataFrame.

Every job function takes ``(spark, data_dir)``.  Jobs that store a model or
stage outputs write under the shared folder named by ``spark.checkpoint.dir``
(see ``shelfrank.config.shared_dir``).
"""
