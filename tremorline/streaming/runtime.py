"""Shared streaming utilities for triggers, checkpoints and deduplication.

Every job takes a trigger ``interval`` in seconds, or ``CATCH_UP_INTERVAL`` to process the available
data and stop. No job sets a watermark: events can arrive days late and some have future timestamps,
so a watermark would silently drop rows. State is therefore kept in RocksDB rather than on the heap.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorline.session import apply_sql_settings
from tremorline.sources.files import Folder
from tremorline.sources.table import Batch

CATCH_UP_INTERVAL = None
# Default trigger intervals for feed polling and for all other streams.
POLL_INTERVAL_SECONDS = 60
BATCH_INTERVAL_SECONDS = 30


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    interval: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch. If it raises, the query fails and retries the batch on restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so the batch identifier is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Batch(query_id, batch_id))

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    trigger = (
        {"availableNow": True}
        if interval is CATCH_UP_INTERVAL
        else {"processingTime": f"{interval} seconds"}
    )
    apply_sql_settings(stream.sparkSession)
    return writer.trigger(**trigger).start()


def get_or_create_query_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query id that batches use as their writer id, generating one for a new checkpoint."""
    checkpoint_dir = Folder(spark, checkpoint)
    if not checkpoint_dir.exists("metadata"):
        checkpoint_dir.write_text("metadata", json.dumps({"id": str(uuid.uuid4())}))
    return json.loads(checkpoint_dir.read_text("metadata"))["id"]


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the first row for each key once, in the batch where the key first appears. Requires update mode.

    ``dropDuplicates`` keeps an arbitrary row within a batch and shuffles every duplicate of a hot key.
    This aggregation respects ``order_by`` and combines duplicates before the shuffle. In a stream,
    ``current_timestamp`` is constant per batch, so a key is new if its min and max batch times are equal.
    """
    value_cols = [name for name in stream.columns if name not in (*key_cols, *order_by)]
    aggregated = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(F.struct(*order_by, *value_cols)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return (
        aggregated.filter("is_new").select(*key_cols, "first.*").select(*stream.columns)
    )
