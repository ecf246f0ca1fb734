"""Inputs: Parquet tables, JSON-lines and text files, message topics and the rate source.

Every reader returns a batch DataFrame, or a streaming one with
``streaming=True``, so the same operators run on both.
"""

from eventflow.sources.files import read_json, read_lines, read_table
from eventflow.sources.topics import ENVELOPE, read_rate, read_rate_batches, read_topic

__all__ = ["ENVELOPE", "read_json", "read_lines", "read_rate", "read_rate_batches", "read_table", "read_topic"]
