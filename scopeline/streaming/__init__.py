"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

Sustainability figures are restated years later, so no job sets a watermark and late data is
never dropped. State is stored in RocksDB, so it can exceed executor memory.
"""
