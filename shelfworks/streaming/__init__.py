"""Streaming jobs that consume the change log, the feed or the staging table.

Each job checkpoints its progress and tags its writes with the micro-batch ID, so restarts, crashes
and batch replays neither lose nor duplicate rows. Late-arriving rows are never dropped.
"""
