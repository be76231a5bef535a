"""Batch jobs.

Each job takes a SparkSession and a `source` (see `tripcadence.sources.tables`) and returns its result
as a DataFrame. Jobs that store or publish data also take an `output` folder; if it is omitted, they
write to scratch space that lasts for the lifetime of the application.
"""
