"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, because records can arrive weeks late and must still be processed.
"""
