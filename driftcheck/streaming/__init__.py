"""Structured Streaming jobs that keep the audit tables current as landed rows arrive.

Each job reads a landing folder with ``readStream`` and a declared schema,
processes micro-batches with the same batch operators as the batch jobs,
and records progress in a checkpoint, so a restart neither loses nor
duplicates rows.  ``trigger(availableNow=True)`` runs a job over what has
landed so far and stops.
"""
