"""Ready-made plans: queries over a table folder (``<root>/<table>.parquet``) and file-to-file jobs.

Each query function takes ``(spark, root)`` and returns a lazy DataFrame; each ``run_*`` job
takes input and output paths, writes its outputs and returns what it counted.
"""
