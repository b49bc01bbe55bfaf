"""Starting and finishing streaming queries."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from comanda.sources.outputs import rewrite
from comanda.sources.tables import table_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start queries inside this block with their state in RocksDB.

    RocksDB keeps state off the executor heap, spills to local disk and
    checkpoints incrementally, which large keyed state (one entry per
    address or id) needs.  A query keeps the provider it started with, so
    the session's own setting is restored for later queries.
    """
    before = spark.conf.get(STATE_PROVIDER_KEY, None)
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER_KEY)
        else:
            spark.conf.set(STATE_PROVIDER_KEY, before)


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, trigger: dict | None = None,
                        name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_append(stream: DataFrame, location: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet table; the file sink's log makes
    the output exactly-once across restarts."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start(location))


def start_complete(stream: DataFrame, location: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, rewriting its result table
    after every micro-batch."""
    return (stream.writeStream.outputMode("complete")
            .foreachBatch(lambda df, _: rewrite(df, location))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def preview_stream(stream: DataFrame, sink: str = "console", name: str | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Show decoded rows as they arrive: ``console`` prints each micro-batch,
    ``memory`` keeps them in a table named ``name`` for inspection."""
    writer = stream.writeStream.format(sink).outputMode("append")
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_of(spark: SparkSession, checkpoint: str) -> str:
    """The name of the run that a checkpoint belongs to; it is kept beside the checkpoint's files."""
    path = f"{checkpoint}/run"
    if not table_exists(spark, path):
        spark.createDataFrame([(uuid.uuid4().hex,)], "run string").coalesce(1).write.parquet(path)
    return spark.read.parquet(path).first().run


class Queries:
    """Streaming queries that run side by side."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def exception(self) -> Exception | None:
        return next((e for q in self.queries if (e := q.exception()) is not None), None)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def run_to_end(query: StreamingQuery | Queries) -> None:
    """Wait for an ``availableNow`` query to drain its source and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_with_follower(query: StreamingQuery, follower: StreamingQuery) -> None:
    """Drain ``query``'s source while ``follower`` reads what it writes, then stop both.

    The follower runs with a trigger that never ends by itself, and has
    processed everything when this returns.
    """
    try:
        run_to_end(query)
        follower.processAllAvailable()
    finally:
        query.stop()
        follower.stop()
