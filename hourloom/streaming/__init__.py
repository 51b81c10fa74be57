"""Streaming jobs that update tables incrementally as files land.

Each job takes a stream and returns a `DataStreamWriter` for the caller to start with a trigger of its
choice. An extract can correct another from months earlier, so no job uses a watermark, and each
produces the same result regardless of input order or batching.
"""
