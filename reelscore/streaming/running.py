"""Running a stream over the files that are there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(writer) -> None:
    """Start ``writer`` on all files not seen yet and wait until they are consumed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def each_batch(df: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None], mode: str) -> None:
    """Hand every micro-batch's output rows and its number to ``merge``."""
    run_available(df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(merge))
