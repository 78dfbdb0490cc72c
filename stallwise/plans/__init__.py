"""Batch jobs that modify the shop's tables.

Each job has three layers: ``decide_*`` assigns an outcome to every request and works on plain
DataFrames; a step applies those decisions and returns an updated ``Store``; and an entry point taking
``(spark, source, target)`` runs the step, saves the store and returns the job's report.
"""
