"""Structured Streaming jobs.

Each ``start_`` function stores its checkpoint and output in one directory, so calling it again with
that directory resumes the query. With ``drain``, it processes all available data and then stops.
"""
