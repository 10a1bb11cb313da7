"""Structured Streaming jobs.

They take the same arguments as the batch jobs, plus a ``StreamSource`` that configures the
input path and trigger interval. A job restarted on the same store resumes where it
stopped.
"""
