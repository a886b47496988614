"""Structured Streaming jobs that incrementally update warehouse tables.

Rows may arrive arbitrarily late, so no job uses a watermark. Each job takes a streaming DataFrame, a
warehouse and a :class:`~erario.streaming.runner.StreamConfig`, and returns the started query.
"""
