"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skylane.defaults import STREAM_TRIGGER


#: What Spark says of a query that has looked for input and found none.
NO_INPUT = "Waiting for data to arrive"


def with_trigger(writer: DataStreamWriter, trigger: str | None = STREAM_TRIGGER,
                 available_now: bool = False) -> DataStreamWriter:
    """A processing-time trigger (one micro-batch per interval), or, with
    ``available_now``, all available input in bounded batches, then stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process everything available now, then stop the query; a failure inside
    the query is raised here."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def completed_batches(query: StreamingQuery) -> int:
    """Micro-batches with input that the query has completed so far."""
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def stop_after_batches(query: StreamingQuery, batches: int = 1, poll_s: float = 0.05) -> int:
    """Stop ``query`` as soon as it has completed ``batches`` micro-batches with
    input, however long they take, when all input is processed, or when it has
    ended by itself. Returns the number completed when it stopped."""
    while completed_batches(query) < batches and query.isActive and query.status["message"] != NO_INPUT:
        time.sleep(poll_s)
    query.stop()
    return completed_batches(query)
