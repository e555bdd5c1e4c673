"""linemill: batch and streaming jobs over raw text lines, written as Spark DataFrame plans.

The library turns line-oriented inputs (traffic records, web logs, documents, card deals,
order and product files, friend lists, video records, address lists, small files) into
typed DataFrames and runs counting, indexing, joining, ranking and graph jobs on them.
Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; only the file jobs in :mod:`linemill.plans.jobs` run actions.
"""

__version__ = "0.1.0"
