"""Streaming outputs: table sinks for append, update and complete mode, topic
sinks, and helpers that run and wait on queries."""

from eventflow.streaming.complete import read_complete
from eventflow.streaming.queries import fan_out, run_to_end, wait_any
from eventflow.streaming.sinks import (
    merge_upserts,
    read_changelog,
    read_landed_topic,
    read_landed_topics,
    read_output,
    read_upserts,
    write_stream,
    write_topic,
)

__all__ = [
    "fan_out",
    "merge_upserts",
    "read_changelog",
    "read_complete",
    "read_landed_topic",
    "read_landed_topics",
    "read_output",
    "read_upserts",
    "run_to_end",
    "wait_any",
    "write_stream",
    "write_topic",
]
