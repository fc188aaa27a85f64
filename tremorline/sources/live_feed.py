"""Poll GeoJSON feeds over HTTP as a stream of snapshots."""

import json
import logging
import urllib.request
from collections.abc import Iterator, Sequence
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

REQUEST_TIMEOUT_SECONDS = 30
# Spark sizes Arrow batches by the input URLs, which are short, so tasks flush their responses at this buffer size.
MAX_BUFFERED_CHARS = 2**20
_RESPONSE_COLUMNS = ("body", "failure", "error")


def fetch_polls(
    polls: DataFrame, timeout: float = REQUEST_TIMEOUT_SECONDS
) -> DataFrame:
    """Fetch each poll's ``address`` on the executors, replacing it with ``body``, ``failure`` and ``error`` columns.

    ``failure`` is "fetch" if the request failed, "json" if the body is not valid JSON, and "shape" if
    it is not a JSON object. ``error`` holds the cause, which is also logged. Failed polls do not fail the job.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def fetch_and_validate(url: str) -> tuple[str | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                body = response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException, ValueError) as error:
            return None, "fetch", f"{type(error).__name__}: {error}"
        try:
            document = json.loads(body, parse_int=float, parse_constant=reject_constant)
        except (ValueError, RecursionError) as error:
            return body, "json", str(error)
        return (
            (body, None, None)
            if isinstance(document, dict)
            else (body, "shape", "The document is not an object")
        )

    def fetch(url: str) -> tuple[str | None, str | None, str | None]:
        body, failure, error = fetch_and_validate(url)
        if failure:
            logging.getLogger("tremorline").warning(
                "The poll of %s failed: %s", url, error
            )
        return body, failure, error

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses, buffered_chars = [], 0
            for num_fetched, url in enumerate(batch["address"].to_pylist(), 1):
                responses.append(fetch(url))
                buffered_chars += len(responses[-1][0] or "")
                if buffered_chars >= MAX_BUFFERED_CHARS or num_fetched == len(batch):
                    output_batch = batch[
                        num_fetched - len(responses) : num_fetched
                    ].drop_columns("address")
                    for name, values in zip(_RESPONSE_COLUMNS, zip(*responses)):
                        output_batch = output_batch.append_column(
                            name, pa.array(values, batch["address"].type)
                        )
                    yield output_batch
                    responses, buffered_chars = [], 0

    schema = StructType(
        [
            *polls.drop("address").schema,
            *(StructField(name, StringType()) for name in _RESPONSE_COLUMNS),
        ]
    )
    return polls.withColumn("address", F.col("address").cast("string")).mapInArrow(
        fetch_batches, schema
    )


def poll_feeds(
    spark: SparkSession, urls: Sequence[str], timeout: float = REQUEST_TIMEOUT_SECONDS
) -> DataFrame:
    """Stream :func:`fetch_polls` results, polling each feed once per trigger. ``run_id`` is the index into ``urls``."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=len(urls), numPartitions=len(urls))
        .load()
    )
    run_id = F.col("value") % len(urls)
    polls_df = rate_df.select(
        F.col("value").alias("snapshot_id"),
        run_id.alias("run_id"),
        F.current_timestamp().alias("polled_at"),
        F.get(F.lit(list(urls)), run_id.cast("int")).alias("address"),
    )
    return fetch_polls(polls_df, timeout)
