"""Whole jobs over a data folder: each public function is `(spark, folder) -> DataFrame`."""
