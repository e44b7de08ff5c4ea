"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. With a trigger interval in ``every``, such as
"1 minute", the query keeps running. Without one, it processes the available data and stops, and the
next run resumes from there. Use a separate store for each running job.
"""
