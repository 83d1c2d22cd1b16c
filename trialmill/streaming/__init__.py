"""Structured Streaming jobs that incrementally update tables from feeds.

Late data is always accepted, so there is no watermark and the stored table itself serves as the state.
Every job produces the same tables regardless of batch boundaries, arrival order or restarts.
"""
