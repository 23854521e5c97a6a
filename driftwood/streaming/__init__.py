"""Watching folders and notice streams: sources, exactly-once sinks, idle stop."""

from driftwood.streaming.idle import stop_when_idle

__all__ = [
    "stop_when_idle",
]
