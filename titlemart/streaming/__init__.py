"""Structured Streaming jobs that incrementally update stored tables from the catalog's feeds.

A job's result depends only on its input rows, never on their order or on micro-batch boundaries. When restarted
at the same location, a job resumes from its checkpoint.
"""
