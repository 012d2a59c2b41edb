"""Cart message processing: JSON bodies read with declared types, dead letters, flattening
into root and child tables, and session and checkout analytics.

Bodies are parsed into variants (JVM-side, no Python), which remember the JSON type of every
value: a field holding a value of another type becomes NULL while the rest of the record is
kept. A body is well-formed only when it is one complete JSON object and nothing else; an
object that repeats a field name is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import parse_dot_decimal
from strata.operators.dedup import latest_per_key

EVENT_KEYS = ["shard", "seq_no", "event_key", "received_at"]
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _value(of: Column | str, name: str) -> tuple[Column, Column]:
    """A field of a variant object, and its type: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID, ARRAY<..> or OBJECT<..>."""
    value = F.try_variant_get(F.col(of) if isinstance(of, str) else of, f"$.{name}", "variant")
    return value, F.schema_of_variant(value)


def text_field(of: Column | str, name: str) -> Column:
    value, kind = _value(of, name)
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def integer_field(of: Column | str, name: str, type_name: str = "bigint") -> Column:
    value, kind = _value(of, name)
    return F.when(kind == "BIGINT", F.try_variant_get(value, "$", type_name))


def number_field(of: Column | str, name: str) -> Column:
    value, kind = _value(of, name)
    return F.when((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))


def _object_field(of: str, name: str, *fields: str) -> Column:
    value, kind = _value(of, name)
    return F.when(kind.startswith("OBJECT"), F.struct(*[text_field(value, f).alias(f) for f in fields]))


def _lines(of: str, price) -> Column:
    """The lines array in body order; an element that is no object is NULL."""

    def line(element: Column) -> Column:
        fields = F.struct(integer_field(element, "product_id").alias("product_id"), integer_field(element, "qty", "int").alias("qty"), price(element).alias("price"))
        return F.when(F.schema_of_variant(element).startswith("OBJECT"), fields)

    return F.transform(F.try_variant_get(of, "$.lines", "array<variant>"), line)


def parsed_body(body: Column | str = "body") -> Column:
    """The body as a variant, or NULL when it is not one complete JSON object.

    The parser ignores what follows the first value. So the body is read as the first of two
    array elements; the second is a digest of the body, which the body cannot hold itself.
    """
    b = F.col(body) if isinstance(body, str) else body
    both = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"'), F.md5(b.cast("binary")), F.lit('"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == F.md5(b.cast("binary"))
    return F.when(whole & b.rlike(r"^\s*\{"), F.try_variant_get(both, "$[0]", "variant"))


def well_formed(body: Column | str = "body") -> Column:
    """True when the body is one complete JSON object (empty, truncated or other text is not)."""
    return parsed_body(body).isNotNull()


def malformed_reason(body: Column | str = "body") -> Column:
    """A short description of why a body is not a JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    t = F.trim(b)
    return (F.when(b.isNull() | (t == ""), F.lit("empty body"))
            .when(~t.startswith("{"), F.lit("not a JSON object"))
            .otherwise(F.lit("truncated or invalid JSON")))


def parse_bodies(events: DataFrame) -> DataFrame:
    """Every event with its body fields; a malformed body gives NULL in every field."""
    time = text_field("__b", "ts")
    return events.select(*EVENT_KEYS, parsed_body("body").alias("__b")).select(
        *EVENT_KEYS, text_field("__b", "type").alias("type"), F.when(time.rlike(ISO_TIME), time.try_cast("timestamp")).alias("ts"),
        text_field("__b", "session").alias("session"), integer_field("__b", "customer_id").alias("customer_id"),
        text_field("__b", "channel").alias("channel"), _object_field("__b", "device", "os", "app_version").alias("device"),
        _lines("__b", lambda line: number_field(line, "price")).alias("lines"),
        integer_field("__b", "sale_id").alias("sale_id"), number_field("__b", "total").alias("total"),
        *[text_field("__b", f).alias(f) for f in ("method", "coupon", "note")])


def split_dead_letters(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows unchanged, malformed rows with an ``error`` description)."""
    ok = well_formed("body")
    good = events.where(ok)
    bad = events.where(~ok).withColumn("error", malformed_reason("body"))
    return good, bad


def messages(events: DataFrame, type_name: str | None = None) -> DataFrame:
    """Well-formed messages, one per event key (a redelivered message repeats the same body).

    Messages of other types than ``type_name`` are dropped before the rest are shuffled.
    """
    parsed = parse_bodies(events.where(well_formed("body")))
    wanted = parsed if type_name is None else parsed.where(F.col("type") == type_name)
    return wanted.dropDuplicates(["event_key"])


def relationalize(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(root table with the device flattened and a line count, child table of lines)."""
    parsed = parse_bodies(events.where(well_formed("body")))
    root = parsed.select(
        "shard", "seq_no", "event_key", "type", "ts", "session", "customer_id", "channel",
        F.col("device.os").alias("device_os"), F.col("device.app_version").alias("device_app_version"),
        "sale_id", "total", "method", "coupon", "note",
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"))
    root = root.withColumn("line_count", F.when(F.col("line_count") < 0, 0).otherwise(F.col("line_count")))
    child = parsed.select("shard", "seq_no", F.posexplode("lines").alias("index", "line")).select(
        "shard", "seq_no", F.col("index").cast("int"), "line.product_id", "line.qty", "line.price")
    return root, child


def resolve_line_prices(events: DataFrame) -> DataFrame:
    """One row per cart line with the price resolved to a double.

    A JSON number is taken as is; a string holding a dot-decimal number (spaces
    around it ignored) is read as that number; anything else is NULL.
    """
    def price(line: Column) -> Column:
        return F.coalesce(number_field(line, "price"), parse_dot_decimal(text_field(line, "price")))

    parsed = events.select("shard", "seq_no", parsed_body("body").alias("__b"))
    return (parsed.select("shard", "seq_no", F.posexplode(_lines("__b", price)).alias("pos", "line"))
            .select("shard", "seq_no", F.col("pos").cast("int"), "line.product_id", "line.qty", "line.price"))


def session_abandonment(msgs: DataFrame) -> DataFrame:
    """Per start date of a session: sessions, abandoned sessions and their share.

    A session starts on the date of its earliest message; it is abandoned when
    it has a ``cart_add`` and no ``checkout``.
    """
    per = (msgs.where(F.col("session").isNotNull()).groupBy("session")
           .agg(F.to_date(F.min("ts")).alias("session_date"),
                F.max((F.col("type") == "cart_add").cast("int")).alias("__add"),
                F.max((F.col("type") == "checkout").cast("int")).alias("__co")))
    flagged = per.withColumn("__ab", (F.coalesce(F.col("__add"), F.lit(0)) == 1)
                             & (F.coalesce(F.col("__co"), F.lit(0)) == 0))
    daily = flagged.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"),
                                                F.count_if("__ab").alias("abandoned"))
    return daily.select("session_date", F.col("sessions").cast("bigint"), F.col("abandoned").cast("bigint"),
                        (F.col("abandoned") / F.col("sessions")).cast("double").alias("rate"))


def checkouts_by_sale(msgs: DataFrame) -> DataFrame:
    """Checkout messages per sale id: how many, and the total of the latest (by ts, then event key)."""
    co = msgs.where((F.col("type") == "checkout") & F.col("sale_id").isNotNull())
    latest = latest_per_key(co, ["sale_id"], [F.col("ts"), F.col("event_key")], ["total"])
    counts = co.groupBy("sale_id").agg(F.count(F.lit(1)).alias("checkouts"))
    return counts.join(latest, "sale_id").select("sale_id", F.col("checkouts").cast("bigint"),
                                                 F.col("total").alias("cart_total"))


def reconcile(left: DataFrame, right: DataFrame, left_amount: str, right_amount: str,
              left_only: str, right_only: str, tolerance: float = 0.005) -> DataFrame:
    """Full join on sale id with a status: one side only, ``match`` within ``tolerance``, else ``mismatch``."""
    l2 = left.withColumn("__l", F.lit(True))
    r2 = right.withColumn("__r", F.lit(True))
    j = l2.join(r2, "sale_id", "full")
    diff = F.abs(F.col(left_amount) - F.col(right_amount))
    status = (F.when(F.col("__r").isNull(), F.lit(left_only))
              .when(F.col("__l").isNull(), F.lit(right_only))
              .when(F.coalesce(diff < tolerance, F.lit(False)), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return j.withColumn("status", status).drop("__l", "__r")
