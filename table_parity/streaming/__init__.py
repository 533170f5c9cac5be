"""Structured Streaming jobs that incrementally update their output tables.

No job uses a watermark, so late data is never dropped. Each job can be stopped and restarted at
any point, and every micro-batch is applied exactly once.
"""
