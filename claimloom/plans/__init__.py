"""Batch jobs, organized by subject area.

Each job is a function that takes a SparkSession and a source location and returns a DataFrame.
Jobs that write output also take a target location. The logic lives in DataFrame transformations
defined alongside each job, which can be used independently.
"""
