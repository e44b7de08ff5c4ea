"""Predefined queries over a data directory.

Every public function in these modules takes ``(spark, data_dir)``, reads full tables from the
directory, and returns a DataFrame with amounts as doubles. Queries that run a job use a new store
under ``spark.checkpoint.dir`` and leave the data directory unchanged.

Fill queries also accept a store as ``data_dir``, in which case they read its rollups and profiles.
Chain block queries accept a store too, once the blocks have been landed in it.
"""
