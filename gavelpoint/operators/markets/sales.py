"""Attribution of orders to sales channels and cities.

Channels overlap: an account that belongs to both a store and an individual counts in both.

* ``reseller``: the customer belongs to a known store, however the order was placed.
* ``individual``: the customer is an individual person, however the order was placed.
* ``online``: an individual's order that was placed online.

Cities are keyed by exact city and state name. The draft study attributes an order to every
*registered* address of its store or person; the final report uses only its *ship-to* address.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from gavelpoint.functions.money import TOTAL, coalesce_zero
from gavelpoint.operators.relational import join_aggregate, union_all
from gavelpoint.sources.tables import Tables

RESELLER = "reseller"
INDIVIDUAL = "individual"
ONLINE = "online"
REGISTERED_CHANNELS = (INDIVIDUAL, RESELLER)
SHIPPED_CHANNELS = (ONLINE, RESELLER)

# The person_type of an individual customer.
INDIVIDUAL_PERSON_TYPE = "IN"
# Name and code of the default country for reports.
HOME_COUNTRY = "United States"
HOME_COUNTRY_CODE = "US"

CITY_KEY = ["city", "state"]
CHANNEL_SALES_COLUMNS = ["online_sales", "reseller_sales"]


def get_addresses(tables: Tables, country: str, state: str | None = None) -> DataFrame:
    """Return addresses in a country, or one of its states, with city, state and coordinates."""
    states = tables["state_province"].filter(col("country_name") == country)
    if state is not None:
        states = states.filter(col("state_name") == state)
    return (
        tables["address"]
        .join(states, "state_province_id")
        .select(
            "address_id",
            "city",
            col("state_name").alias("state"),
            "latitude",
            "longitude",
        )
    )


def get_channel_accounts(tables: Tables, channel: str) -> DataFrame:
    """Return the customer accounts eligible for ``channel``, with their store or person id."""
    if channel == RESELLER:
        entity_key = "store_id"
        entities = tables["sales_store"]
    else:
        entity_key = "person_id"
        entities = tables["person"].filter(col("person_type") == INDIVIDUAL_PERSON_TYPE)
    return (
        tables["sales_customer"]
        .join(entities, col(entity_key) == col("business_entity_id"), "left_semi")
        .select(
            "customer_id",
            lit(channel).alias("channel"),
            col(entity_key).alias("entity_id"),
        )
    )


def aggregate_orders(orders: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate orders by account, ship-to address, online flag and any ``extra_keys``.

    Pre-aggregating before a join preserves sales totals and shuffles only a few rows for each
    high-volume account.
    """
    return orders.groupBy(
        "customer_id", "ship_to_address_id", "online_order_flag", *extra_keys
    ).agg(F.sum("sub_total").alias("sub_total"), count("*").alias("order_count"))


def assign_channels(
    orders: DataFrame, tables: Tables, channels: Sequence[str]
) -> DataFrame:
    """Return one row per order and matching channel, adding ``channel`` and ``entity_id``."""
    accounts = union_all(get_channel_accounts(tables, channel) for channel in channels)
    matched = orders.join(accounts, "customer_id")
    if ONLINE in channels:
        return matched.filter((col("channel") != ONLINE) | col("online_order_flag"))
    return matched


def join_shipping_address(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner join orders to ``addresses`` on the ship-to address."""
    return orders.join(addresses, col("ship_to_address_id") == col("address_id"))


def get_address_registrations(tables: Tables, addresses: DataFrame) -> DataFrame:
    """Return one row per address registration by a store or person (``entity_id``)."""
    registrations = tables["business_entity_address"].select(
        col("business_entity_id").alias("entity_id"), "address_id"
    )
    return registrations.join(addresses, "address_id")


def shipped_sales(
    tables: Tables,
    addresses: DataFrame,
    channels: Sequence[str] = SHIPPED_CHANNELS,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Attribute sales to channels and ship-to addresses. ``orders`` defaults to all order totals."""
    if orders is None:
        orders = aggregate_orders(tables["sales_order_header"])
    return assign_channels(join_shipping_address(orders, addresses), tables, channels)


def registered_sales(
    tables: Tables, addresses: DataFrame, channels: Sequence[str] = REGISTERED_CHANNELS
) -> DataFrame:
    """Return each store's or person's total sales, repeated for each address registration."""
    sales_sum = F.sum("sub_total").alias("sub_total")
    account_totals = tables["sales_order_header"].groupBy("customer_id").agg(sales_sum)
    entity_totals = (
        assign_channels(account_totals, tables, channels)
        .groupBy("entity_id", "channel")
        .agg(sales_sum)
    )
    return join_aggregate(
        get_address_registrations(tables, addresses), entity_totals, "entity_id"
    )


def attribute_orders(tables: Tables, addresses: DataFrame) -> DataFrame:
    """Attribute each order to channels and cities by both registered and ship-to address."""
    orders = tables["sales_order_header"]
    orders_by_definition = {
        "registered": assign_channels(orders, tables, REGISTERED_CHANNELS).join(
            get_address_registrations(tables, addresses), "entity_id"
        ),
        "ship_to": shipped_sales(tables, addresses, orders=orders),
    }
    columns = [
        "sales_order_id",
        "channel",
        "located_by",
        "entity_id",
        *CITY_KEY,
        "sub_total",
    ]
    return union_all(
        df.withColumn("located_by", lit(definition)).select(columns)
        for definition, df in orders_by_definition.items()
    )


def sum_by_channel(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``online_sales`` and ``reseller_sales`` per group, null where a channel has no orders.

    The draft definitions use individuals' orders as a proxy for online demand.
    """
    is_reseller = col("channel") == RESELLER
    return sales.groupBy(*group_cols).agg(
        F.sum(when(~is_reseller, col("sub_total"))).cast(TOTAL).alias("online_sales"),
        F.sum(when(is_reseller, col("sub_total"))).cast(TOTAL).alias("reseller_sales"),
    )


def merge_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Sum channel totals by ``group_cols``."""
    return totals.groupBy(*group_cols).agg(
        F.sum("online_sales").alias("online_sales"),
        F.sum("reseller_sales").alias("reseller_sales"),
    )


def add_stored_totals(
    stored: DataFrame, totals: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add the ``stored`` channel totals to each row of ``totals``, matching on ``join_keys``."""
    previous_totals = stored.select(
        *join_keys, struct(*CHANNEL_SALES_COLUMNS).alias("before")
    )
    sums = [
        coalesce(col(name) + col(f"before.{name}"), name, f"before.{name}").alias(name)
        for name in CHANNEL_SALES_COLUMNS
    ]
    return totals.join(previous_totals, join_keys, "left").select(*join_keys, *sums)


def fill_missing_sales(totals: DataFrame) -> DataFrame:
    """Replace null channel totals with 0."""
    return totals.withColumns(
        {name: coalesce_zero(name) for name in CHANNEL_SALES_COLUMNS}
    )


def compute_market_gaps(totals: DataFrame) -> DataFrame:
    """Keep groups with online orders and add ``market_gap``: online minus reseller sales."""
    gap = (col("online_sales") - col("reseller_sales")).cast(TOTAL)
    with_demand = totals.filter(col("online_sales").isNotNull())
    return fill_missing_sales(with_demand).withColumn("market_gap", gap)
