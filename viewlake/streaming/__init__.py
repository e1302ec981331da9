"""Structured Streaming jobs.

Every ``start_*`` function takes an ``interval``: the trigger interval, or ``None`` to process all
available data and stop. In both modes the job resumes from its checkpoint with exactly-once semantics.
"""
