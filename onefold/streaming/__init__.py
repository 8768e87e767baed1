"""Structured Streaming jobs that incrementally update stored tables.

Late data is always processed, so these jobs use no watermark. State is stored in the tables
themselves, where it can be queried and does not consume executor memory.
"""
