"""Structured Streaming jobs: message scan, relay, archive, the star-schema load and live reports.

Each job takes a trigger: a 30-second processing-time trigger for continuous runs, or
``available_now`` to drain what is there and stop (backfill and tests). Every query keeps its own
checkpoint, so a restart resumes where the last committed batch ended.
"""
