"""Analyses of valid sales and carts whose naive forms would multiply rows: distinct customers
over moving periods, cohorts, promotions, corrections, returns and products bought together.

Each first reduces sales to the grain of its question (a customer and month, a customer and
day, a channel and day), so that windows run over small tables and no customer's rows need
to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import cents_to_money, to_cents
from strata.functions.parsing import as_long
from strata.functions.text import channel_key
from strata.operators.joins import broadcast_if_small
from strata.plans import cart, silver


# ---------------------------------------------------------------- customers

def customer_cohorts(valid: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers of the cohort, those active again, retention and revenue."""
    monthly = valid.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum(to_cents("amount")).alias("cents"))
    months = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "cents")).alias("months"))
    since = F.months_between("m.month", "cohort_month").cast("int").alias("months_since")
    active = (months.select("cohort_month", F.explode("months").alias("m")).groupBy("cohort_month", since)
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("m.cents").alias("cents")))
    # Everyone is active in their first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), cents_to_money("cents").alias("revenue"))


def active_customers(valid: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Exact numbers of customers with a sale in the last ``periods`` days, for every region and sale date.

    A customer is active from a purchase until the period ends or the next purchase begins
    it anew. So a purchase adds one at its day and takes one off at the end, and running
    sums over days give the counts without looking at a customer twice.
    """
    bought = valid.groupBy("customer_region", "customer_id").agg(F.array_sort(F.collect_set(F.unix_date("sale_date"))).alias("days"))
    spans = bought.select("customer_region", F.posexplode("days").alias("i", "day"), F.get("days", F.col("i") + 1).alias("next"))
    names = [f"active_{p}d" for p in periods]
    begins = F.struct("day", *[F.lit(1).alias(n) for n in names])
    ends = [F.struct(F.least(F.col("day") + p, F.col("next")).alias("day"), *[F.lit(-1 if q == p else 0).alias(n) for q, n in zip(periods, names)]) for p in periods]
    changes = spans.select("customer_region", F.explode(F.array(begins, *ends)).alias("c")).select("customer_region", "c.*", F.lit(False).alias("asked"))
    all_days = valid.agg(F.collect_set(F.unix_date("sale_date")))
    calendar = valid.select("customer_region").distinct().select(
        "customer_region", F.explode(all_days.scalar()).alias("day"), *[F.lit(0).alias(n) for n in names], F.lit(True).alias("asked"))
    daily = changes.unionByName(calendar).groupBy("customer_region", "day").agg(*[F.sum(n).alias(n) for n in names], F.max("asked").alias("asked"))
    until = Window.partitionBy("customer_region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("customer_region", "day", "asked", *[F.sum(n).over(until).cast("bigint").alias(n) for n in names]).where("asked")
            .select("customer_region", F.date_from_unix_date("day").alias("sale_date"), *names))


# ---------------------------------------------------------------- promotions

def merged_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Periods of each ``key`` (NULL is one) with overlapping and touching ones joined into one."""
    by_start = Window.partitionBy(key).orderBy(start, end)
    latest = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = periods.where(F.col(start) < F.col(end)).withColumn("apart", F.coalesce((F.col(start) > latest).cast("int"), F.lit(1)))
    return (islands.withColumn("island", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(key, "island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("island"))


def promo_uplift(valid: DataFrame, promos: DataFrame) -> DataFrame:
    """Revenue of each channel and day inside and outside promotions, against the channel's mean day without any.

    Periods are merged first, so a sale meets at most one of its channel and one of all channels.
    """
    periods = merged_periods(promos.select(channel_key("channel").alias("promo_channel"), "starts_at", "ends_at"), "promo_channel", "starts_at", "ends_at")
    last_day = F.to_date(F.col("ends_at") - F.expr("INTERVAL 1 MICROSECOND"))
    days = periods.withColumn("promo_day", F.explode(F.sequence(F.to_date("starts_at"), last_day)))
    sales = valid.select(channel_key("channel").alias("channel_key"), "sale_date", "sold_at", to_cents("amount").alias("cents"))

    def mark(frame: DataFrame, found: DataFrame, name: str, same_channel: Column) -> DataFrame:
        found = broadcast_if_small(found.select("promo_channel", "promo_day", "starts_at", "ends_at", F.lit(True).alias(name)))
        during = (F.col("sale_date") == F.col("promo_day")) & (F.col("sold_at") >= F.col("starts_at")) & (F.col("sold_at") < F.col("ends_at"))
        return frame.join(found, during & same_channel, "left").drop("promo_channel", "promo_day", "starts_at", "ends_at")

    marked = mark(sales, days.where("promo_channel IS NULL"), "everywhere", F.lit(True))
    marked = mark(marked, days.where("promo_channel IS NOT NULL"), "here", F.col("channel_key") == F.col("promo_channel"))
    inside = F.coalesce("everywhere", "here").isNotNull()
    daily = marked.groupBy("channel_key", "sale_date").agg(
        F.coalesce(F.sum(F.when(inside, F.col("cents"))), F.lit(0)).alias("inside"), F.coalesce(F.sum(F.when(~inside, F.col("cents"))), F.lit(0)).alias("outside"),
        F.max(inside).alias("promoted"))
    channel = Window.partitionBy("channel_key")
    plain = ~F.col("promoted")
    baseline = cents_to_money(F.sum(F.when(plain, F.col("outside"))).over(channel)) / F.nullif(F.count_if(plain).over(channel), F.lit(0))
    return (daily.withColumn("baseline", baseline)
            .select("channel_key", "sale_date", cents_to_money("inside").alias("inside_revenue"), cents_to_money("outside").alias("outside_revenue"), "baseline",
                    F.when(F.col("promoted"), cents_to_money(F.col("inside") + F.col("outside")) / F.nullif(F.col("baseline"), F.lit(0.0))).alias("uplift")))


# ---------------------------------------------------------------- corrections

def late_correction_impact(sales: DataFrame) -> DataFrame:
    """Valid revenue per month by the first delivery of each sale and by the latest, from one pass over the landed rows.

    Rows without a sale id cannot be corrected: the one that silver keeps counts on both sides.
    """
    fields = ["source_file", "sold_at", "customer_id", "product_id", "quantity", "unit_price", "channel"]
    kept = sales.withColumn("sale_id", as_long(sales, "sale_id")).groupBy("sale_id").agg(
        F.max(F.struct("landed_at", *fields)).alias("after"),
        F.max(F.struct((-F.unix_micros("landed_at")).alias("early"), "landed_at", *fields)).alias("first"))
    before = F.when(F.col("sale_id").isNull(), F.col("after")).otherwise(F.col("first").dropFields("early"))
    versions = kept.select("sale_id", F.posexplode(F.array(before, F.col("after"))).alias("late", "v")).select("sale_id", "late", "v.*")
    amount, date, valid = silver.derived_fields()
    typed = silver.type_sales(versions, "late").select(
        "sale_id", "late", F.struct(valid.alias("valid"), F.year(date).alias("year"), F.month(date).alias("month"), amount.alias("amount")).alias("v"))
    sides = typed.groupBy("sale_id").agg(*[F.max(F.when(F.col("late") == i, F.col("v"))).alias(n) for i, n in enumerate(("before", "after"))])
    month = {side: F.when(F.col(f"{side}.valid"), F.struct(f"{side}.year", f"{side}.month")) for side in ("before", "after")}
    each = sides.withColumn("m", F.explode(F.array_distinct(F.array_compact(F.array(*month.values())))))
    cents = [F.coalesce(F.sum(F.when(month[side] == F.col("m"), to_cents(f"{side}.amount"))), F.lit(0)).alias(side) for side in month]
    corrected = F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("corrected_sales")
    return each.groupBy("m.year", "m.month").agg(*cents, corrected).select(
        "year", "month", cents_to_money("before").alias("revenue_before"), cents_to_money("after").alias("revenue_after"),
        cents_to_money(F.col("after") - F.col("before")).alias("change"), "corrected_sales")


def silver_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values, by sale id (NULL is one), and the columns that differ."""
    names = [c for c in new.columns if c != "sale_id"]
    before = old.select(F.col("sale_id").alias("old_id"), F.struct(*names).alias("old"), F.lit(True).alias("known"))
    joined = new.join(before, F.col("sale_id").eqNullSafe(F.col("old_id")), "left")
    differs = F.array_compact(F.array(*[F.when(~F.col(n).eqNullSafe(F.col(f"old.{n}")), F.lit(n)) for n in names]))
    changed = F.when(F.col("known"), differs).otherwise(F.array().cast("array<string>"))
    return (joined.withColumn("changed_columns", changed).where(F.col("known").isNull() | (F.size("changed_columns") > 0))
            .select(*new.columns, F.when(F.col("known"), F.lit("changed")).otherwise(F.lit("added")).alias("change"), "changed_columns"))


# ---------------------------------------------------------------- returns

def returns_to_purchases(sales: DataFrame) -> DataFrame:
    """Returned units matched to the purchases they came from, the oldest first, by customer and product.

    Lay a customer's bought units of a product end to end. Returns, in order of time, take
    back the next units of that line, as far as bought by then. Where each return ends is a
    running minimum, so one ordered pass gives all takings; units that overlap a purchase
    came from it.
    """
    ids = ["sale_id", "customer_id", "product_id", "sold_at"]
    known = sales.where(" AND ".join(f"{c} IS NOT NULL" for c in ids))
    moves = known.where("is_valid AND quantity > 0 OR quantity < 0 AND unit_price > 0").select(
        *ids, "unit_price", F.greatest("quantity", F.lit(0)).cast("long").alias("bought"), F.greatest(-F.col("quantity").cast("long"), F.lit(0)).alias("returned"))
    # A purchase at the very time of a return comes first, whatever its sale id.
    line = Window.partitionBy("customer_id", "product_id").orderBy("sold_at", F.col("returned") > 0, "sale_id")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = moves.withColumns({"bought_to": F.sum("bought").over(so_far), "returned_to": F.sum("returned").over(so_far)})
    # Returns beyond what was bought by then take nothing; later ones begin where those before them ended.
    spare = F.min(F.when(F.col("returned") > 0, F.col("bought_to") - F.col("returned_to"))).over(so_far)
    placed = placed.withColumn("taken_to", F.col("returned_to") + F.least(F.lit(0), F.coalesce(spare, F.lit(0))))
    placed = placed.withColumn("taken_from", F.coalesce(F.lag("taken_to").over(line), F.lit(0)))
    returns = placed.where("returned > 0").select("customer_id", "product_id", F.col("sale_id").alias("return_id"), F.col("sold_at").alias("returned_at"), "returned", "taken_from", "taken_to")
    purchases = placed.where("bought > 0").select("customer_id", "product_id", F.col("sale_id").alias("purchase_id"), F.col("sold_at").alias("purchased_at"), "unit_price",
                                                  (F.col("bought_to") - F.col("bought")).alias("bought_from"), "bought_to")
    units = F.least("taken_to", "bought_to") - F.greatest("taken_from", "bought_from")
    matched = (returns.join(purchases, ["customer_id", "product_id"]).where("taken_from < bought_to AND bought_from < taken_to")
               .select("return_id", "purchase_id", "customer_id", "product_id", "returned_at", "purchased_at", units.alias("units"), (units * F.col("unit_price")).alias("reversed_revenue")))
    left = F.col("returned") - (F.col("taken_to") - F.col("taken_from"))
    unmatched = returns.where(left > 0).select("return_id", F.lit(None).cast("long").alias("purchase_id"), "customer_id", "product_id", "returned_at",
                                               F.lit(None).cast("timestamp").alias("purchased_at"), left.alias("units"), F.lit(None).cast("double").alias("reversed_revenue"))
    return matched.unionByName(unmatched)


# ---------------------------------------------------------------- carts

def product_affinity(events: DataFrame) -> DataFrame:
    """Products found together in carts at checkout, with support, confidence and lift.

    A product paired with itself counts the baskets that hold it, so one aggregation over the
    pairs within baskets gives all counts.
    """
    products = F.array_sort(F.array_distinct(F.array_compact(F.transform("lines", lambda line: line["product_id"]))))
    checkouts = cart.parse_bodies(events.where(cart.well_formed("body"))).where("type = 'checkout'")
    first = checkouts.groupBy("event_key").agg(F.min(F.struct("received_at", "shard", "seq_no", products.alias("products"))).alias("first"))
    baskets = first.select(F.col("first.products").alias("products")).where("size(products) > 0")
    pairs = (baskets.select(F.explode("products").alias("product_a"), "products")
             .select("product_a", F.explode(F.filter("products", lambda p: p >= F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    single = pairs.where("product_a = product_b")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    joined = (pairs.where("product_a < product_b").join(single.select("product_a", F.col("baskets").alias("with_a")), "product_a")
              .join(single.select("product_b", F.col("baskets").alias("with_b")), "product_b"))
    confidence = F.col("baskets") / F.col("with_a")
    return joined.select("product_a", "product_b", "baskets", (F.col("baskets") / total).alias("support"), confidence.alias("confidence_ab"),
                         (F.col("baskets") / F.col("with_b")).alias("confidence_ba"), (confidence / (F.col("with_b") / total)).alias("lift"))
