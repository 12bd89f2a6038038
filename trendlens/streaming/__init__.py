"""Structured Streaming: watermarked windows, restart-safe sinks, upserts and replays."""
