"""Stopping a watch after an idle period.

Spark has no trigger that ends after a quiet spell, so :func:`stop_when_idle`
watches query progress from the driver and stops the query once no poll has
brought a new file for ``idle`` seconds.
"""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def stop_when_idle(query: StreamingQuery, idle_seconds: float = 120.0, check_seconds: float = 5.0, clock=time.monotonic) -> int:
    """Block until ``idle_seconds`` pass without new input, then stop the query.

    A file without rows is new input too, and so is a batch for as long as it
    runs: a running batch is never stopped, whatever time it takes.
    Returns the number of input rows the query processed; a query that
    fails meanwhile raises its error here.
    """
    last_input, seen_batches, total = clock(), set(), 0
    while query.isActive:
        for progress in query.recentProgress:
            batch = progress["batchId"]
            if batch in seen_batches:
                continue
            seen_batches.add(batch)
            rows = progress.get("numInputRows", 0) or 0
            total += rows
            if rows or any(s["startOffset"] != s["endOffset"] for s in progress["sources"]):
                last_input = clock()
        if query.status["isTriggerActive"] and query.status["isDataAvailable"]:
            last_input = clock()
        if clock() - last_input >= idle_seconds:
            query.stop()
            break
        query.awaitTermination(check_seconds)
    failure = query.exception()
    if failure is not None:
        raise failure
    return total
