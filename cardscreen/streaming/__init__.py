"""Structured Streaming jobs that consume the terminal message topic.

No job sets a watermark, because payments can arrive weeks late and must still be processed.
"""
