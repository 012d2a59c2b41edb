"""Checkouts that no payment follows in time, found in the cart stream while it runs.

Checkouts and payments are joined as streams. Event time is the arrival of a message: once
messages have arrived that are later than any payment for a checkout could be, the join lets
go of that checkout and says whether it was paid. The outcome of every checkout message is
appended to a table, and ``unpaid_checkouts`` reads from it: of repeated messages the one
received first counts, whatever batch decided it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.cart import parse_bodies, well_formed
from strata.session import use_utc
from strata.streaming.ingest import ANY_AGE, _run, read_sink

#: Minutes: how long after a checkout its payment counts, how late messages may arrive, and how
#: far the arrival order of the source and the clocks of senders may be off.
PAY_WITHIN, LATEST_ARRIVAL, DISORDER = 30, 7 * 1440, 1440
#: A pair of messages that closes the stream: later than all others, it lets every checkout be decided.
_CLOSING = "9000-01-01T00:00:00Z"


def _messages(events: DataFrame) -> DataFrame:
    parsed = parse_bodies(events.where(well_formed("body")))
    on_time = F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {LATEST_ARRIVAL} MINUTES")
    return parsed.where(on_time)


def decide_checkouts(spark: SparkSession, source_path: str, path: str, checkpoint: str, max_files_per_trigger: int = 100,
                     close: bool = False, timeout_s: float | None = None, max_batches: int | None = None) -> None:
    """Read new cart events from ``source_path`` and append the checkouts decided by them to ``path``.

    Calls with the same ``checkpoint`` go on where the last one ended, also if it was cut
    short. ``close`` says that no events will follow: the last checkouts are then decided too.
    """
    use_utc(spark)
    schema = "event_key LONG, shard INT, seq_no LONG, received_at TIMESTAMP, body STRING"
    closing = f"{checkpoint}-closing"
    ends = spark.createDataFrame([(f'{{"type":"{kind}","ts":"{_CLOSING}"}}',) for kind in ("checkout", "payment")], "body string")
    if close:
        ends.select(F.lit(None).cast("long").alias("event_key"), F.lit(None).cast("int").alias("shard"), F.lit(None).cast("long").alias("seq_no"),
                    F.lit(_CLOSING).cast("timestamp").alias("received_at"), "body").coalesce(1).write.mode("append").parquet(closing)
    else:
        spark.createDataFrame([], schema).write.mode("append").parquet(closing)

    def source(folder: str, files: int) -> DataFrame:
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files).option("maxFileAge", ANY_AGE).parquet(folder))

    events = source(source_path, max_files_per_trigger).unionByName(source(closing, 1))
    sent = _messages(events).withWatermark("received_at", f"{DISORDER} minutes")
    checkouts = sent.where("type = 'checkout'").select("event_key", "shard", "seq_no", "received_at", "session", "customer_id", "sale_id", F.col("ts").alias("checkout_at"), "total")
    payments = sent.where("type = 'payment'").select(F.col("session").alias("paid_session"), F.col("sale_id").alias("paid_sale"), F.col("ts").alias("paid_at"), F.col("received_at").alias("paid_received"))
    # A payment that counts arrives at most this long before or after its checkout; later, both are forgotten.
    apart = f"INTERVAL {LATEST_ARRIVAL + DISORDER + PAY_WITHIN} MINUTES"
    pays = F.expr(f"""session = paid_session AND sale_id = paid_sale
        AND paid_at >= checkout_at AND paid_at <= checkout_at + INTERVAL {PAY_WITHIN} MINUTES
        AND paid_received >= received_at - {apart} AND paid_received <= received_at + {apart}""")
    decided = (checkouts.join(payments, pays, "leftOuter")
               .select(*checkouts.columns, F.col("paid_at").isNotNull().alias("paid"), F.date_format("received_at", "yyyy-MM-dd").alias("ingest_date")))
    _run(decided.writeStream.format("parquet").partitionBy("ingest_date").outputMode("append"), checkpoint, path, timeout_s, max_batches)


def unpaid_checkouts(spark: SparkSession, path: str) -> DataFrame:
    """The decided checkouts in ``path`` that stayed unpaid, one row per event key."""
    fields = ["session", "customer_id", "sale_id", "checkout_at", "total"]
    first = F.min(F.struct("received_at", "shard", "seq_no", (~F.col("paid")).alias("unpaid"), *fields)).alias("first")
    return (read_sink(spark, path).groupBy("event_key").agg(first).where("first.unpaid")
            .select("event_key", *[f"first.{f}" for f in fields]))


UNPAID_CHECKOUTS_SQL = """
WITH m AS (
  SELECT event_key, shard, seq_no, received_at, json_extract_string(body, '$.type') AS type,
         CAST(json_extract_string(body, '$.ts') AS TIMESTAMPTZ) AS ts, json_extract_string(body, '$.session') AS session,
         CAST(json_extract_string(body, '$.customer_id') AS BIGINT) AS customer_id,
         CAST(json_extract_string(body, '$.sale_id') AS BIGINT) AS sale_id, CAST(json_extract_string(body, '$.total') AS DOUBLE) AS total
  FROM cart_events WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
timely AS (SELECT * FROM m WHERE received_at <= ts + INTERVAL 7 DAY),
c AS (SELECT * FROM timely WHERE type = 'checkout'
      QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY received_at, shard, seq_no) = 1)
SELECT event_key, session, customer_id, sale_id, CAST(ts AS TIMESTAMP) AS checkout_at, total FROM c
WHERE NOT EXISTS (SELECT 1 FROM timely p WHERE p.type = 'payment' AND p.session = c.session AND p.sale_id = c.sale_id
                  AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 30 MINUTE)
"""
