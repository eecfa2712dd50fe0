"""Assignment of online customers to their nearest reseller by drive time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from gavelpoint.functions.money import coalesce_zero
from gavelpoint.operators.markets.reach import get_store_registrations
from gavelpoint.operators.markets.sales import (
    ONLINE,
    RESELLER,
    assign_channels,
    shipped_sales,
)
from gavelpoint.operators.routes import find_nearest_origins
from gavelpoint.sources.tables import Tables


def find_nearest_stores(tables: Tables, max_drive_seconds: int) -> DataFrame:
    """Find the nearest ``store_id`` by ``drive_seconds`` for each ``junction_id``.

    The shortest-path search starts from the stores, so it runs on the reversed road graph.
    """
    roads = tables["road_segment"].filter(col("drive_seconds") > 0)
    reversed_edges = roads.select("to_junction_id", "from_junction_id", "drive_seconds")
    two_way_edges = roads.filter("not one_way").select(
        "from_junction_id", "to_junction_id", "drive_seconds"
    )
    stores = get_store_registrations(tables).join(
        tables["address_junction"], "address_id"
    )
    nearest = find_nearest_origins(
        reversed_edges.union(two_way_edges).toDF("node", "next_node", "cost"),
        stores.select("junction_id", "business_entity_id").toDF("node", "origin"),
        max_drive_seconds,
    )
    return nearest.toDF("junction_id", "store_id", "drive_seconds")


def compute_trade_areas(tables: Tables, max_drive_seconds: int) -> DataFrame:
    """Return each store's reseller sales and totals for online orders it is the nearest store to."""
    online_totals = (
        shipped_sales(tables, tables["address_junction"], [ONLINE])
        .groupBy("junction_id")
        .agg(F.sum("order_count").alias("orders"), F.sum("sub_total").alias("sales"))
        .join(find_nearest_stores(tables, max_drive_seconds), "junction_id")
        .groupBy("store_id")
        .agg(
            F.sum("orders").alias("online_orders"),
            F.sum("sales").alias("online_sales"),
            F.max("drive_seconds").alias("longest_drive_seconds"),
        )
    )
    sales_sum = F.sum("sub_total").alias("sub_total")
    account_totals = tables["sales_order_header"].groupBy("customer_id").agg(sales_sum)
    sales_by_store = assign_channels(account_totals, tables, [RESELLER]).groupBy(
        col("entity_id").alias("store_id")
    )
    return (
        tables["sales_store"]
        .select(col("business_entity_id").alias("store_id"))
        .join(online_totals, "store_id", "left")
        .join(sales_by_store.agg(sales_sum), "store_id", "left")
        .select(
            "store_id",
            zeroifnull("online_orders").alias("online_orders"),
            coalesce_zero("online_sales").alias("online_sales"),
            "longest_drive_seconds",
            coalesce_zero("sub_total").alias("reseller_sales"),
        )
    )
