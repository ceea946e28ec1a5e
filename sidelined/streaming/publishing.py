"""Exactly-once publishing of micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sidelined.errors import CommitError
from sidelined.jobs.run import RunContext
from sidelined.session import (
    PAGE_BATCH_SETTINGS,
    STATE_SETTINGS,
    settings,
    get_unset_settings,
)
from sidelined.sinks.warehouse import Transaction
from sidelined.storage import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    ``files_per_batch`` limits the files per micro-batch; the rest are deferred to later batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, run: RunContext, source: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return run.sources.stream(source, **options)


AVAILABLE_NOW = TriggerConfig()


def publish_batches(
    run: RunContext,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Transaction], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and a transaction.

    The batch ID is committed together with the tables. On restart, Spark replays the last batch unless
    it was recorded as complete; the stored ID makes that replay idempotent. Batch IDs reset with a
    new checkpoint, so the tables only accept writes from the query that first wrote them.
    """
    marker_key = f"stream:{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = run.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(), run.warehouse.transaction() as transaction:
            last_commit = transaction.marks.get(
                marker_key, {"stream": query_id, "batch": -1}
            )
            if last_commit["stream"] != query_id:
                raise CommitError(
                    f"the checkpoint of stream {name} is not the one that its tables were built with"
                )
            if batch_id > last_commit["batch"]:
                write_batch(batch_df, transaction)
                transaction.marks[marker_key] = {"stream": query_id, "batch": batch_id}
            else:
                # Evaluate the replayed batch anyway, or stateful operators will not save their state.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(publish_batch)
    )
    # A streaming query copies the session configuration when it starts.
    with settings(
        run.spark, get_unset_settings(run.spark, STATE_SETTINGS | PAGE_BATCH_SETTINGS)
    ):
        return writer.option(
            "checkpointLocation", (run.warehouse.root / "_streams" / name).path
        ).start()
