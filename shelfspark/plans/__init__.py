"""Runnable jobs: read the input tables of a folder, run operators, write results.

Every registered job takes ``(spark, folder of input tables)`` and returns a
DataFrame; jobs that store results return what they stored, read back.
"""
