"""Estimate distinct counts, quantiles and heavy hitters using bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from gavelpoint.functions.times import utc_date

# 2**14 HyperLogLog registers give a standard error of 0.8%; small sets are counted almost exactly.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_buyers_by_area(sales: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per city, per state and overall.

    Sales are aggregated only at city level; the higher levels merge the city sketches.
    """
    city_sketches = sales.groupBy("state", "city").agg(
        F.sum("order_count").alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    level = when(grouping("state") == 1, "country").when(grouping("city") == 1, "state")
    return (
        city_sketches.rollup("state", "city")
        .agg(
            level.otherwise("city").alias("area_level"),
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .fillna("", ["state", "city"])
        .select("area_level", "state", "city", "order_count", "buyers")
    )


def estimate_order_quantiles(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Return the order count and approximate ``sub_total`` quantiles for each group."""
    quantiles = percentile_approx(
        "sub_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy(*group_cols).agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(
    df: DataFrame, id_cols_by_role: dict[str, str], min_support: float
) -> DataFrame:
    """Return each role's ids that occur in at least a ``min_support`` share of rows, with counts.

    The first pass builds a bounded candidate list with no false negatives; the second counts only
    those candidates. Neither pass shuffles a row per distinct id.
    """
    candidates = df.freqItems(list(id_cols_by_role.values()), min_support / 2).first()
    subjects = []
    for (role, id_col), frequent_ids in zip(id_cols_by_role.items(), candidates):
        id_literals = ", ".join(
            ["null", *(f"{value}L" for value in frequent_ids if value is not None)]
        )
        subject_id = expr(f"if({id_col} in ({id_literals}), {id_col}, null)")
        subjects.append(struct(lit(role).alias("role"), subject_id.alias("subject_id")))
    total_count = F.sum("request_count").over(Window.partitionBy("role"))
    return (
        df.select(inline(array(*subjects)))
        .groupBy("role", "subject_id")
        .agg(count("*").alias("request_count"))
        .withColumn("is_heavy", col("request_count") / total_count >= min_support)
        .filter(col("is_heavy") & col("subject_id").isNotNull())
        .drop("is_heavy")
    )


def estimate_rolling_bidders(
    bids: DataFrame, group_col: str, window_days: int
) -> DataFrame:
    """Count bids and estimate distinct bidders over a rolling window of ``window_days`` days.

    The result has one row per group and day with bids. Each daily sketch is built once and merged
    into every window that contains that day.
    """
    daily_sketches = bids.groupBy(group_col, utc_date("bid_date").alias("day")).agg(
        count("*").alias("bids"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(group_col, date_add("day", "age").alias("bid_day"))
        .agg(
            F.sum("bids").alias("bid_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("bidders"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )
