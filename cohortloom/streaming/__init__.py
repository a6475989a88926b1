"""Streaming jobs that update tables as records arrive.

Clinical records can arrive years late, so these streams use no watermark and never drop late data. State is stored
on disk and checkpointed with query progress. To resume a stopped stream, restart it with the same directories.
"""
