"""Structured Streaming ingestion into bronze.

Both jobs use a file source and the Parquet file sink with a checkpoint. The
source records the files it has offered in the checkpoint's offset and source
logs; the sink records committed files in its ``_spark_metadata`` log, and a
micro-batch counts as done only when both logs are written. A query stopped at
any point and started again from the same checkpoint therefore neither loses
nor repeats a file or a row. Readers must read the sink folder through Spark,
which consults the metadata log.

``trigger(availableNow=True)`` processes everything present, in micro-batches,
then stops: the bookmark-style "load what is new since the last run".
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans.bronze import AUDIT_COLUMNS, LandingSource, utc
from strata.session import use_utc
from strata.sources.files import relative_path, text_schema

log = logging.getLogger(__name__)

#: Files count as new whatever their time; by default a stream skips those a week behind the newest.
ANY_AGE = "36500d"


def _run(writer, checkpoint: str, path: str, timeout_s: float | None, max_batches: int | None = None) -> None:
    """Run a stream to completion of everything available, or stop it after ``max_batches``.

    Stopping is a deliberate interruption: a batch cut short is not committed and
    runs again when the query restarts from the same checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if max_batches:
        import time
        query = writer.trigger(processingTime="0 seconds").start(path)
        deadline = time.monotonic() + (timeout_s or 3600)
        while time.monotonic() < deadline:
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches or (query.recentProgress and not query.status["isDataAvailable"]
                                            and not query.status["isTriggerActive"]):
                break
            time.sleep(0.2)
        query.stop()
        return
    query = writer.trigger(availableNow=True).start(path)
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream into {path} did not finish in {timeout_s} s")
    if query.exception():
        raise query.exception()


def load_new_files(spark: SparkSession, landing_root: str, source: LandingSource, bronze_path: str,
                   checkpoint: str, now: datetime | None = None, max_files_per_trigger: int = 1000,
                   timeout_s: float | None = None, max_batches: int | None = None) -> None:
    """Append to bronze only landing files that no earlier run has loaded.

    The run clock ``now`` stamps every row loaded by this run. A reset is a new
    checkpoint with a new, empty bronze folder: the next run then loads every
    file once.
    """
    use_utc(spark)
    now = utc(now)
    base = f"{landing_root.rstrip('/')}/{source.folder}"
    schema = text_schema(source.fields)
    stream = (spark.readStream.schema(schema).option("header", True).option("nullValue", "").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("basePath", base).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("maxFileAge", ANY_AGE).csv(f"{base}/dt=*"))
    rows = stream.select(
        *source.fields,
        F.to_date(F.regexp_extract("_metadata.file_path", r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)).alias("dt"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        relative_path(landing_root).alias("source_file"))
    audited = rows.withColumns({
        "ingested_at": F.lit(now).cast("timestamp"),
        "batch_id": F.lit(now.strftime("%Y%m%d%H%M%S")),
        "ingest_date": F.lit(now.strftime("%Y-%m-%d")),
    }).select(*source.fields, *AUDIT_COLUMNS)
    writer = audited.writeStream.format("parquet").partitionBy("ingest_date").outputMode("append")
    _run(writer, checkpoint, bronze_path, timeout_s, max_batches)


def stream_events_to_bronze(spark: SparkSession, source_path: str, schema: StructType | str,
                            bronze_path: str, checkpoint: str, event_time: str = "received_at",
                            max_files_per_trigger: int = 1, timeout_s: float | None = None,
                            max_batches: int | None = None) -> None:
    """Append a stream of event files to bronze in micro-batches, unparsed.

    ``ingest_date`` is the event's arrival date; ``ingested_at`` is the
    micro-batch's start time and ``batch_id`` derives from it, so both are set
    per micro-batch.
    """
    use_utc(spark)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("maxFileAge", ANY_AGE).parquet(source_path))
    batch_time = F.current_timestamp()
    out = stream.withColumns({
        "ingest_date": F.date_format(event_time, "yyyy-MM-dd"),
        "ingested_at": batch_time,
        "batch_id": F.date_format(batch_time, "yyyyMMddHHmmssSSS"),
    })
    writer = out.writeStream.format("parquet").partitionBy("ingest_date").outputMode("append")
    _run(writer, checkpoint, bronze_path, timeout_s, max_batches)


def new_load_state(root: str) -> tuple[str, str]:
    """A reset: fresh (bronze folder, checkpoint folder) under ``root`` for ``load_new_files``.

    The next run with these folders loads every landing file once. Earlier state is
    left in place (nothing is deleted), so a reset can be undone by going back to it.
    """
    import uuid
    tag = uuid.uuid4().hex[:12]
    base = root.rstrip("/")
    return f"{base}/bronze-{tag}", f"{base}/checkpoint-{tag}"


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """A streaming sink folder as a table (only committed files, via the metadata log).

    The ``ingest_date`` partition stays text.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) if c == "ingest_date" else F.col(c) for c in df.columns])
