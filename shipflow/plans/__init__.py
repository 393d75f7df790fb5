"""Runnable jobs: each reads the landed tables of a warehouse folder and returns one DataFrame.

Every job has the signature ``job(spark, base_dir)``; parameters keep their documented defaults.
"""
