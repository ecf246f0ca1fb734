"""Column expressions used inside the operators; all built into Spark, no Python UDFs."""

from eventflow.functions.columns import field_at, parse_time, utf8_text

__all__ = ["field_at", "parse_time", "utf8_text"]
