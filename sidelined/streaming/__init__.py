"""Structured Streaming jobs that update warehouse tables as new files arrive.

No job uses a watermark, because rows can arrive weeks late and must still be processed. Results do
not depend on arrival order or micro-batch boundaries.
"""
