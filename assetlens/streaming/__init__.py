"""Structured Streaming jobs over enrollment extracts arriving in a landing folder.

Progress is kept in checkpoints; each micro-batch writes its output under its
batch id, replacing any earlier attempt, so a restart neither loses nor
repeats records.
"""
