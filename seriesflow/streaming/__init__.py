"""Structured Streaming jobs that keep tables up to date between refreshes.

Each `..._writer` function takes a streaming DataFrame and returns a `DataStreamWriter` that
checkpoints to the warehouse; start it with the trigger of your choice. Each `stream_...` job
backfills a warehouse by replaying a landed feed through one of these writers.
"""
