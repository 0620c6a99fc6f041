"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Late data is always accepted, so no job uses a watermark. Each produces the same result as its batch
counterpart, regardless of arrival order, micro-batch boundaries, replays and restarts.
"""
