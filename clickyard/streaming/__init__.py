"""Structured Streaming forms of the jobs, with checkpointed keyed state.

Streams read Kafka's record columns, from a live topic or from landed
files.  Sinks write one folder per micro-batch id, so a micro-batch that is
run again after a failure replaces its own output instead of adding a copy.
"""
