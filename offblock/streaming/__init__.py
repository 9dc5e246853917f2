"""Structured Streaming jobs, built from the same operators as their batch counterparts.

Each ``start_...`` function takes a streaming DataFrame from any source and returns the running
query. When restarted with the same ``Destination``, it resumes without losing or duplicating rows.
"""
