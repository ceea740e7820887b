"""Structured Streaming jobs that incrementally update tables as data arrives.

Data can arrive months late and must never be dropped, so no job uses a watermark. Final results are
independent of input order and micro-batch boundaries.
"""
