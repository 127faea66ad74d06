"""A stream of changes kept as a table of current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.operators.dedupe import keep_first
from strata.sinks.lake import Lake


def start_current(
    lake: Lake, stream: DataFrame, target: str, keys: Sequence[str], order: Sequence[Column], checkpoint: str, trigger: str = "availableNow"
) -> StreamingQuery:
    """Merge every batch of changes into ``target``, which keeps the first row per key under ``order``.

    The order must tell any two different rows apart. Then late and repeated
    changes, any split into batches and a batch that runs twice after a
    restart give the same table. A batch that fails leaves the table as it was.
    ``trigger`` is ``availableNow`` or an interval.
    """

    def merge(batch: DataFrame, _: int) -> None:
        rows, current = keep_first(batch, keys, order), lake.read_or_none(target)
        if current is not None:
            rows = keep_first(current.unionByName(rows), keys, order)
        lake.publish(rows, target)

    when = {"availableNow": True} if trigger == "availableNow" else {"processingTime": trigger}
    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**when).start()
