"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Feed data can be arbitrarily late, so no job sets a watermark and late rows are never dropped.
Aggregation-only jobs keep their state in Spark's state store. Jobs that also join keep their
state in the stored tables, where skewed keys can be split as in the batch jobs.
"""
