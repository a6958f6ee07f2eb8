"""Queries and whole jobs over a data folder.

Every public function here takes ``(spark, data_dir, ...)``, reads the
site's tables from ``data_dir`` and returns the result DataFrame; jobs that
produce new snapshots also write them when given an output folder.
"""
