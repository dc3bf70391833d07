"""Aggregate reports over parsed records.

Distinct counts use Spark's distinct aggregation, which first groups by the
report key and the counted value (spreading a hot key over many tasks) and
only then by the report key.  Top-k per group uses a ranking window whose
limit Spark applies before the shuffle.  Exact quantiles rank only the
values of the one bin that holds each target rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.functions.keys import is_event, is_present, numeric_user_id
from clickyard.functions.timecols import micros, utc_date, whole_years
from clickyard.schemas import ADD_TO_CART, CHECKOUT_STARTED, ORDER_CONFIRMED, VISIT

UNMATCHED = "unmatched"


def daily_counts(records: DataFrame) -> DataFrame:
    """Per UTC day and event name: records, distinct users and anonymous records."""
    return (records.withColumn("day", utc_date("ts")).groupBy("day", "event_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_id").alias("users"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("anonymous")))


def heavy_senders(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """User ids (NULL included) sending more than ``min_share`` of all records."""
    total = records.select(F.count(F.lit(1))).scalar()
    return (records.groupBy("user_id").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("share", F.col("records") / total)
            .where(F.col("share") > min_share))


def top_items_per_day(cart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most added items per UTC day; ties go to the smaller item in byte order."""
    per_item = cart.withColumn("day", utc_date("ts")).groupBy("day", "item_url").agg(
        F.count(F.lit(1)).alias("adds"), F.count_distinct("user_id").alias("users"))
    ranked = per_item.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("adds"), F.asc("item_url"))))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "item_url", "adds", "users")


def activity_profiles(records: DataFrame) -> DataFrame:
    """Per present user id: first and last time, and counts of records, visits, cart adds, orders, items."""
    cart = is_event("event_name", ADD_TO_CART) & is_present("item_url")
    return (records.where(is_present("user_id")).groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_event("event_name", VISIT), 1)).alias("visits"),
        F.count(F.when(cart, 1)).alias("cart_adds"),
        F.count(F.when(is_event("event_name", ORDER_CONFIRMED), 1)).alias("orders"),
        F.count_distinct(F.when(cart, F.col("item_url"))).alias("distinct_items")))


def email_domains(orders: DataFrame) -> DataFrame:
    """Per lower-cased domain (text after the last '@'): orders, buyers and distinct addresses."""
    with_at = orders.where(F.col("order_email").contains("@"))
    return (with_at.withColumn("domain", F.lower(F.substring_index("order_email", "@", -1)))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"),
                                   F.count_distinct(F.lower("order_email")).alias("addresses")))


def user_countries(users: DataFrame) -> DataFrame:
    """Distinct (id, country_code) pairs of the dimension, as given."""
    return users.select(F.col("id").alias("_uid"), "country_code").distinct()


def with_country(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows with the country of each distinct matching users value, or 'unmatched'.

    A row whose users rows hold several countries appears once per country.
    """
    keyed = rows.withColumn("_uid", numeric_user_id("user_id"))
    countries = user_countries(users).withColumn("_matched", F.lit(True))
    joined = keyed.join(countries, "_uid", "left")
    return joined.withColumn(
        "country_code", F.when(F.col("_matched"), F.col("country_code")).otherwise(F.lit(UNMATCHED))
    ).drop("_uid", "_matched")


def age_band(birthdate: str, on_date) -> F.Column:
    """Age band at a date: 'unknown' when birthdate is NULL or after the date."""
    age = whole_years(birthdate, on_date)
    return (F.when(F.col(birthdate).isNull() | (age < 0), F.lit("unknown"))
            .when(age < 18, F.lit("<18")).when(age <= 24, F.lit("18-24")).when(age <= 34, F.lit("25-34"))
            .when(age <= 44, F.lit("35-44")).when(age <= 54, F.lit("45-54")).when(age <= 64, F.lit("55-64"))
            .otherwise(F.lit("65+")))


def funnel(records: DataFrame, touches: DataFrame) -> DataFrame:
    """Per first-touch channel: users, and how many later carted, checked out and ordered."""
    order_key = F.struct("ts", "partition", "offset")
    cart = is_event("event_name", ADD_TO_CART) & is_present("item_url")
    latest = records.where(is_present("user_id")).groupBy("user_id").agg(
        F.max(F.when(cart, order_key)).alias("_cart"),
        F.max(F.when(is_event("event_name", CHECKOUT_STARTED), order_key)).alias("_checkout"),
        F.max(F.when(is_event("event_name", ORDER_CONFIRMED), order_key)).alias("_order"))
    ft = touches.where(is_present("user_id")).select(
        "user_id", "channel", F.struct(F.col("first_ts").alias("ts"), "partition", "offset").alias("_ft"))
    joined = ft.join(latest, "user_id", "left")

    def later(c: str):
        return F.count(F.when(F.col(c) > F.col("_ft"), 1))

    return (joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"), later("_cart").alias("carted"),
        later("_checkout").alias("checked_out"), later("_order").alias("ordered"))
        .withColumn("order_rate", F.col("ordered") / F.col("users")))


def exact_quantiles(values: DataFrame, group: str, value: str, probabilities: dict[str, float],
                    bin_width: int = 1 << 20) -> DataFrame:
    """Per group: for each name, the smallest value v with at least p of the group's values <= v.

    ``value`` must be an integer column.  Exact, without holding a group's
    values in one buffer: counts per (group, value) are binned, cumulative
    bin counts (a small table) locate the bin holding each target rank, and
    only that bin's distinct values are ranked.  Output: group, ``n`` and
    one column per name.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)))
    bins = counts.groupBy(group, "_bin").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = bins.withColumns({"_through": F.sum("_bc").over(upto), "_n": F.sum("_bc").over(Window.partitionBy(group))})
    targets = bins.select(group, "_bin", "_n", "_through", "_bc", F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.ceil(F.col("_n") * F.lit(p)).cast("bigint").alias("k"))
        for name, p in probabilities.items()])).alias("_t"))
    targets = targets.where((F.col("_through") - F.col("_bc") < F.col("_t.k")) & (F.col("_t.k") <= F.col("_through")))
    targets = targets.select(group, "_bin", "_n", F.col("_t.q").alias("_q"),
                             (F.col("_t.k") - (F.col("_through") - F.col("_bc"))).alias("_rank"))
    in_bin = counts.join(targets, [group, "_bin"])
    running = Window.partitionBy(group, "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (in_bin.withColumn("_cum", F.sum("_c").over(running)).where(F.col("_cum") >= F.col("_rank"))
             .groupBy(group, "_q").agg(F.min(value).alias("_v"), F.max("_n").alias("_n")))
    return found.groupBy(group).agg(
        F.max("_n").alias("n"), *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in probabilities])


def lag_quantiles(orders: DataFrame) -> DataFrame:
    """Per channel: orders, and the lower median and 90th percentile of the order lag in seconds.

    Lags are whole milliseconds, so the quantiles are computed exactly on
    integer milliseconds and reported in seconds.
    """
    lagged = orders.select("marketing_channel", (micros("ts") - micros("touch_ts")).alias("_lag_us"))
    q = exact_quantiles(lagged, "marketing_channel", "_lag_us", {"median": 0.5, "p90": 0.9},
                        bin_width=1 << 30)
    return q.select("marketing_channel", F.col("n").alias("orders"),
                    (F.col("median") / F.lit(1e6)).alias("median_lag_s"), (F.col("p90") / F.lit(1e6)).alias("p90_lag_s"))
