"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults the product uses. Jobs with side effects (staged files, published
tables, logs, rejects, state) write under ``lake``; by default a fresh run
folder inside the session's lake folder (see ``candlelake.session.lake_dir``),
so each call starts from the given tables. Pass the same ``lake`` twice to
rerun against earlier results.
"""
