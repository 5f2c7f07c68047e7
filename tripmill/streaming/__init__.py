"""Streaming jobs that update tables incrementally as files arrive.

Trips can arrive months late, and a single bad timestamp decades in the future would advance a
watermark past all valid data. These streams therefore use no watermark and never drop late data.
State lives in the target table, into which each micro-batch is merged.
"""
