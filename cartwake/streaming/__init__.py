"""Structured Streaming jobs that incrementally update tables from the landed feeds.

Versions can arrive days late and exports out of order. No row may be dropped, so the streams do not use watermarks.
Each micro-batch ends with idempotent upserts, which makes replays safe.
"""
