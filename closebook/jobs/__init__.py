"""Batch jobs that write their results to a store. Each is safe to rerun, even if interrupted."""
