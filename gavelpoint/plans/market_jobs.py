"""Jobs that publish sales reports to an ``output`` folder.

If ``output`` is omitted, a new folder is created under ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, when

from gavelpoint.functions.times import utc_month
from gavelpoint.operators.markets import rankings
from gavelpoint.operators.markets.rankings import TOP_CANDIDATES, TOP_RESELLERS
from gavelpoint.operators.markets.sales import (
    HOME_COUNTRY,
    CITY_KEY,
    RESELLER,
    add_stored_totals,
    sum_by_channel,
    aggregate_orders,
    get_addresses,
    registered_sales,
    shipped_sales,
    fill_missing_sales,
)
from gavelpoint.operators.relational import labelled_union
from gavelpoint.plans.market_reports import DEMAND_STATE, GAP_STATE
from gavelpoint.session import checkpoint
from gavelpoint.sources.batches import DEFAULT_BATCHES, split_into_batches
from gavelpoint.sources.output import Append, OutputFolder, Replace, Upsert


def site_report_final(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    gap_state: str = GAP_STATE,
    demand_state: str = DEMAND_STATE,
    reseller_limit: int = TOP_RESELLERS,
) -> DataFrame:
    """Publish the four reports of the final store-location study, overwriting earlier versions.

    Three of them share one aggregation of orders by city. Returns the sales figures of all four.
    """
    tables = OutputFolder(spark, output, folder)
    addresses = get_addresses(tables, country)
    reseller_sales = registered_sales(tables, addresses, [RESELLER])
    top_locations = rankings.top_reseller_locations(reseller_sales, reseller_limit)
    city_sales = checkpoint(sum_by_channel(shipped_sales(tables, addresses), *CITY_KEY))
    reports = {
        "top_reseller_cities": rankings.sum_locations_by_city(top_locations),
        "state_ranking": rankings.rank_states(city_sales, missing_as_zero=True),
        "market_gap": _build_gap_report(city_sales, gap_state),
        "city_demand": _build_demand_report(city_sales, demand_state),
    }
    published = _publish(
        tables, reports, {"market_gap": gap_state, "city_demand": demand_state}
    )
    return published.select("report", "state", "city", "online_sales", "reseller_sales")


def site_study_draft(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    gap_state: str = GAP_STATE,
    demand_state: str = DEMAND_STATE,
    reseller_limit: int = TOP_RESELLERS,
    limit: int = TOP_CANDIDATES,
) -> DataFrame:
    """Publish the eight reports of the draft study, overwriting earlier versions.

    All reports share one scan of the orders. Returns their union, with nulls for missing columns.
    """
    tables = OutputFolder(spark, output, folder)
    store_id = when(col("channel") == RESELLER, col("entity_id"))
    sales = checkpoint(
        registered_sales(tables, get_addresses(tables, country))
        .groupBy("channel", store_id.alias("entity_id"), *CITY_KEY)
        .agg(F.sum("sub_total").alias("sub_total"))
    )
    city_sales = sum_by_channel(sales, *CITY_KEY)
    top_locations = rankings.top_reseller_locations(sales, reseller_limit)
    reports = {
        "top_resellers": rankings.with_store_names(
            top_locations, tables["sales_store"]
        ),
        "top_reseller_cities": rankings.sum_locations_by_city(top_locations),
        "online_sales_by_city": rankings.cities_by_sales(city_sales, "online_sales"),
        "reseller_sales_by_city": rankings.cities_by_sales(
            city_sales, "reseller_sales"
        ),
        "store_candidates": rankings.top_cities_by_gap(
            city_sales, top_locations, limit
        ),
        "state_ranking_registered": rankings.rank_states(
            city_sales, missing_as_zero=False
        ),
        "market_gap_registered": _build_gap_report(city_sales, gap_state),
        "city_demand_registered": _build_demand_report(city_sales, demand_state),
    }
    state_by_report = {
        "market_gap_registered": gap_state,
        "city_demand_registered": demand_state,
    }
    return _publish(tables, reports, state_by_report).select(
        "report",
        "state",
        "city",
        "store_id",
        "store_name",
        "online_sales",
        "reseller_sales",
        "market_gap",
        "online_rank",
        "reseller_rank",
    )


def refresh_city_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    country: str = HOME_COUNTRY,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Add the orders booked since the last run to the monthly totals in ``city_sales``.

    Late-arriving orders count toward the month they were placed. Each batch upserts only the
    affected totals. Its commit also stores the booking-time watermark and the ids of orders booked
    exactly at the watermark, since more with that timestamp may still arrive. Returns all totals.
    """
    tables = OutputFolder(spark, output, folder)
    key_columns = [*CITY_KEY, "order_month"]
    month = utc_month("order_date").alias("order_month")
    addresses = get_addresses(tables, country)
    watermark = tables.progress.get("booked_until")
    orders = tables["sales_order_header"]
    start_after = watermark
    if watermark is not None and "last_booked_order" in tables:
        orders = orders.join(tables["last_booked_order"], "sales_order_id", "left_anti")
        start_after = watermark - 1
    for batch, batch_end in split_into_batches(
        orders, "booked_ts", batches, start_after
    ):
        sales = shipped_sales(tables, addresses, orders=aggregate_orders(batch, month))
        batch_totals = sum_by_channel(sales, *key_columns)
        stored_totals = (
            tables["city_sales"] if "city_sales" in tables else batch_totals.limit(0)
        )
        is_at_batch_end = col("booked_ts") == timestamp_micros(
            lit(batch_end).cast("long")
        )
        boundary_ids = batch.filter(is_at_batch_end).select("sales_order_id")
        changes = {
            "city_sales": Upsert(
                fill_missing_sales(
                    add_stored_totals(stored_totals, batch_totals, key_columns)
                ),
                key_columns,
            ),
            "last_booked_order": (
                Append(boundary_ids)
                if batch_end == watermark
                else Replace(boundary_ids)
            ),
        }
        tables.commit(changes, {"booked_until": batch_end})
    return tables["city_sales"]


def _build_gap_report(city_sales: DataFrame, state: str) -> DataFrame:
    return rankings.cities_by_gap(city_sales.filter(col("state") == state)).drop(
        "state"
    )


def _build_demand_report(city_sales: DataFrame, state: str) -> DataFrame:
    sales_in_state = city_sales.filter(col("state") == state)
    return rankings.cities_by_sales(sales_in_state, "online_sales").drop("state")


def _publish(
    tables: OutputFolder,
    reports: Mapping[str, DataFrame],
    state_by_report: Mapping[str, str],
) -> DataFrame:
    """Commit the reports and read them back as one table with common column names."""
    tables.commit({name: Replace(df) for name, df in reports.items()})
    column_renames = {
        "total_sales": "reseller_sales",
        "total_city_sales": "reseller_sales",
    }
    published = {
        name: tables[name].withColumnsRenamed(column_renames) for name in reports
    }
    for name, state in state_by_report.items():
        published[name] = published[name].withColumn("state", lit(state))
    return labelled_union("report", published)
