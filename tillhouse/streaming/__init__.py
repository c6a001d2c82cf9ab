"""Structured Streaming jobs. None uses a watermark, so late-arriving sales are never dropped."""
