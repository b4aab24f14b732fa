"""Streaming jobs that incrementally maintain warehouse tables.

Late data is never dropped, so state cannot be evicted with a watermark. The jobs therefore keep their state
in warehouse tables instead of Spark's state store, where it would grow without bound.
"""
