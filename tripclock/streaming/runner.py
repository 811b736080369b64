"""Shared streaming helpers for deduplication and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripclock.operators.frames import cached, create_small_frame
from tripclock.session import temporary_options
from tripclock.sources.tables import Workspace

TRIGGER_INTERVAL_KEY = "spark.tripclock.triggerInterval"

_STOP_CHECK_INTERVAL_SECONDS = 3600

# Readers may still be using the last few versions of an aggregate table.
_AGGREGATE_VERSIONS_TO_RETAIN = 10

# Without watermarks some state is unbounded, so it must be able to spill to disk.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would overload
    one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    sink: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    growing_state: bool = False,
    give_up: Callable[[], bool] = lambda: False,
) -> bool:
    """Run the named stream, calling ``sink(df, batch_name)`` for each uncommitted micro-batch.

    After an interruption, the last batch is replayed with the same name and rows. Appending it by
    name or upserting its aggregates by key therefore gives exactly-once results.

    A long-running stream polls ``give_up`` periodically. Return True if that stopped the query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State only advances if the batch is computed, so force it even if already written.
            batch_df.count()
            sink(batch_df, f"{name}:{batch_id}")

    conf = stream.sparkSession.conf
    interval = conf.get(TRIGGER_INTERVAL_KEY, None)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", workspace.path_of(f"streams/{name}/checkpoint"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    options = {
        k: v
        for k, v in _ROCKSDB_STATE_OPTIONS.items()
        if growing_state and not conf.get(k, None)
    }
    with temporary_options(stream.sparkSession, options):
        query = writer.start()
    try:
        while not query.awaitTermination(_STOP_CHECK_INTERVAL_SECONDS):
            if give_up():
                return True
        return False
    finally:
        query.stop()


def upsert_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    name: str,
    post_process: Callable[[DataFrame], DataFrame] = lambda df: df,
    growing_state: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into table ``name`` and return its rows.

    ``post_process`` adds columns that depend on other keys' aggregates, such as a threshold. The
    aggregates are reset when ``source`` changes. Each run expires its own old table versions as it
    writes new ones.
    """
    table = workspace.table(name)

    def overwrite_table(df: DataFrame) -> None:
        table.replace(post_process(df), source=source)
        table.expire_own(keep=_AGGREGATE_VERSIONS_TO_RETAIN)

    def upsert_batch(updates: DataFrame, _: str) -> None:
        overwrite_table(table.merged_with(updates, keys))

    if table.exists() and table.note("source") != source:
        overwrite_table(
            create_small_frame(aggregates.sparkSession, [], aggregates.schema)
        )
    stream_name = f"{name}/{source}" if source else name
    run_stream(
        aggregates, workspace, stream_name, upsert_batch, "update", growing_state
    )
    return (
        table.read()
        if table.exists()
        else post_process(table.read(or_empty=aggregates.schema))
    )
