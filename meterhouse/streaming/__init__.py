"""Structured Streaming jobs that update warehouse tables as trip files arrive.

Trips can arrive weeks late and must still be counted, so no job sets a watermark. Instead, only
low-cardinality aggregates use Spark's state store; state that grows with trip volume is in tables.
"""
