"""Predefined queries over a folder of captured tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. The folder contains the tables in
:data:`topupwatch.sources.archive.SCHEMAS`. Queries that write tables or run a stream use a new folder
under ``spark.checkpoint.dir``, then read back and return the output.
"""
