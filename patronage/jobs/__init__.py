"""Batch jobs that read feeds or stored tables and write their results to storage."""
