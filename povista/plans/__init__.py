"""Jobs: each reads the landed tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, source, **params)`` where
``source`` is the folder holding the landed Parquet tables. Jobs that keep
outputs (tables, models, quarantines) write them under the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
