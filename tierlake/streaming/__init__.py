"""Structured Streaming jobs over the raw topic and the change log.

Stateless steps are the batch functions of :mod:`tierlake.plans`; state is
either Spark's state store (bounded by watermarks) or a small table the
job keeps itself, and every sink is idempotent per micro-batch so a restart
neither loses nor repeats output.
"""
