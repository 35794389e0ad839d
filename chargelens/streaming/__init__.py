"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark: the feed corrects records days later, and late rows must not be dropped.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
