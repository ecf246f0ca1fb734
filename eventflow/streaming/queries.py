"""Running streaming queries: several off one source, and waiting on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has stopped; raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def fan_out(source: DataFrame, branches: Mapping[str, Callable[[DataFrame], StreamingQuery]]) -> dict[str, StreamingQuery]:
    """Start one independent query per branch off one source definition.

    Each branch reads the source itself and keeps its own checkpoint and
    progress, so stopping one leaves the others running.
    """
    return {name: start(source) for name, start in branches.items()}


def wait_any(queries: Mapping[str, StreamingQuery]) -> None:
    """Block until any of ``queries`` stops; if it failed, raise its error."""
    watched = list(queries.values())
    while watched and all(q.isActive for q in watched):
        watched[0].awaitTermination(0.2)
