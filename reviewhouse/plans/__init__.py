"""Jobs of the warehouse: each module holds pure DataFrame plans plus ``*_job(spark, source_dir)``
entry points that read the landing tables from a folder and return the result DataFrame."""
