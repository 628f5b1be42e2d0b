"""Checkpointed Structured Streaming jobs.

The counting operators of :mod:`stopwise.operators` work unchanged on a
streaming DataFrame; this package adds the running of them: triggers,
checkpoints, and the sinks that publish results after every micro-batch.
"""
