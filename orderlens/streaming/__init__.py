"""Structured Streaming jobs that consume the order feed.

No job uses a watermark, so late messages are never dropped and duplicates are detected however late they arrive.
Results are independent of arrival order, batch sizes and restarts.
"""
