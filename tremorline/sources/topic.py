"""The event message topic, backed by either Kafka or a directory of Parquet files.

Both backends expose ``key``, ``value`` and ``timestamp`` columns. Messages with the same key are
ordered by ``msg_offset``, then ``msg_tiebreak``.
"""

from collections.abc import Sequence
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.schema import MESSAGE_SCHEMA
from tremorline.sources.journal import Journal
from tremorline.sources.table import Batch

_RECORD_COLUMNS = ("key", "value", "timestamp")


class Topic(Protocol):
    def publish(
        self, messages: DataFrame, order_by: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Publish messages, ordered within each key by the integer or timestamp columns in ``order_by``."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def read_stream(self) -> DataFrame:
        """Read the messages as a stream."""


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/topic?option=value``, or a ``FolderTopic`` for any other path."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, location)


class FolderTopic:
    """A topic backed by Parquet files. Each publish is atomic, and replayed batches are skipped.

    Messages are not sorted or assigned sequential offsets; each one stores its own sort key values.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(
            spark, path, f"{MESSAGE_SCHEMA}, msg_tiebreak array<bigint>"
        )

    def publish(
        self, messages: DataFrame, order_by: Sequence[str], batch: Batch | None = None
    ) -> None:
        dtypes = dict(messages.dtypes)
        offset_col, *tiebreak_cols = (
            F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)
            for name in order_by
        )
        offset = offset_col.cast("bigint")
        tiebreak = F.array(*tiebreak_cols).cast("array<bigint>")
        records_df = messages.select(
            offset.alias("msg_offset"), *_RECORD_COLUMNS, tiebreak.alias("msg_tiebreak")
        )
        self._journal.append(records_df, batch)

    def read(self) -> DataFrame:
        return self._journal.read()

    def read_stream(self) -> DataFrame:
        return self._journal.read_stream()


class KafkaTopic:
    """A topic backed by Kafka, using Spark's ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once: a replayed batch may be sent twice, and the consumer deduplicates by id.
    Offsets are per partition; they order a key's messages because each key maps to one partition,
    and the partition number breaks ties between keys. To preserve that order, a single task sends all
    of a key's messages in each publish, however skewed the key is.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: dict[str, str] | None = None,
    ):
        self._spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(
        self, messages: DataFrame, order_by: Sequence[str], batch: Batch | None = None
    ) -> None:
        sorted_df = messages.repartition(
            F.coalesce("key", "value")
        ).sortWithinPartitions(*order_by)
        sorted_df.select("key", "value").write.format("kafka").options(
            **self.options, topic=self.name
        ).save()

    def read(self) -> DataFrame:
        return self._load(self._spark.read)

    def read_stream(self) -> DataFrame:
        return self._load(self._spark.readStream)

    def _load(self, reader) -> DataFrame:
        records_df = (
            reader.format("kafka").options(**self.options, subscribe=self.name).load()
        )
        tiebreak = F.array(F.col("partition").cast("bigint"))
        return records_df.select(
            F.col("offset").alias("msg_offset"),
            *_RECORD_COLUMNS,
            tiebreak.alias("msg_tiebreak"),
        )
