"""Streaming checks that incrementally update stored results.

No monitor uses a watermark, because dropping late rows would hide the data quality issues the
checks are meant to detect. Results are therefore independent of row order and batch boundaries.
"""
