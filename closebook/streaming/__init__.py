"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function returns a running query. ``every`` sets a processing-time trigger (such as
``"5 minutes"``); without it, the query processes all available input and stops. In both modes it
resumes from its checkpoint in the store, and late-arriving data is never dropped for being late.
"""
