"""Run streaming queries over all data available since their last checkpoint."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelmart.sources.warehouse import Warehouse

# A foreachBatch callback, called with the micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


def run_stream(
    warehouse: Warehouse, name: str, stream: DataFrame, handler: BatchHandler
) -> None:
    """Call ``handler`` on each micro-batch, blocking until all available data is processed.

    If interrupted, the next run with the same ``name`` resumes from the uncommitted batch.
    """
    _build_stream_writer(warehouse, name, stream, handler).start().awaitTermination()


def run_update_stream(
    warehouse: Warehouse,
    name: str,
    agg_stream: DataFrame,
    handler: BatchHandler,
    state_partitions: int,
) -> None:
    """Like :func:`run_stream`, but for an aggregation in update mode: batches hold changed groups.

    By default, Spark keeps state files for every shuffle partition, however small the state.
    A query copies the session config on start, so the partition count is overridden only until then.
    """
    writer = _build_stream_writer(warehouse, name, agg_stream, handler).outputMode(
        "update"
    )
    conf = agg_stream.sparkSession.conf
    with _query_start_lock:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, state_partitions)
        try:
            query = writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    query.awaitTermination()


def _build_stream_writer(
    warehouse: Warehouse, name: str, stream: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(availableNow=True)
    )
