"""Structured Streaming versions of the lap, pit-stop and results jobs.

Sources are folders that landing files are dropped into; every job keeps its progress and
state in a checkpoint folder, so stopping and restarting it neither loses nor repeats
input.  Jobs that keep a running result per key use stateful streaming aggregation and
rewrite only those parts of the result table that a trigger changed.
"""
