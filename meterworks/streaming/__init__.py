"""Structured Streaming jobs on the live message feed.

Nodes send late, duplicate and clock-skewed messages, and no reading may be lost as a result. The
jobs therefore use no watermarks: results are independent of batch boundaries, read order and restarts.
"""
