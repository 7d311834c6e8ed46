"""Whole jobs over a folder of tables.

Every public function here takes ``(spark, root)``, where ``root`` is a
folder holding the Parquet tables (``articles.parquet``, ``label_rules.parquet``
and so on), and returns the job's result as a DataFrame.
"""
