"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet table per name (``order_placed.parquet`` ...).
Jobs that also write result tables put them in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote.
"""
