"""Structured Streaming jobs that incrementally update stored tables as files land in a folder.

None of them sets a watermark: sales, revisions and duplicates are processed however late they arrive, so results are
independent of arrival order and micro-batch boundaries.
"""
