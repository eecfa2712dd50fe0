"""Declared schemas: 64-bit ids, money with four decimal places and UTC timestamps."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gavelpoint.functions.money import MONEY, MULTIPLIER

ID = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
DEGREES = DoubleType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "auction_request": _build_schema(
        request_id=ID,
        kind=TEXT,
        request_ts=TIME,
        received_ts=TIME,
        product_id=ID,
        customer_id=ID,
        bid_amount=MONEY,
        initial_bid_price=MONEY,
        expire_date=TIME,
        start_time=TIME,
        end_time=TIME,
        active_only=FLAG,
        client_note=TEXT,
    ),
    "auction": _build_schema(
        auction_id=ID,
        product_id=ID,
        initial_bid_price=MONEY,
        expire_date=TIME,
        auction_status=TEXT,
        listed_date=TIME,
        updated_date=TIME,
        winning_customer_id=ID,
    ),
    "bid": _build_schema(
        bid_id=ID, auction_id=ID, customer_id=ID, bid_amount=MONEY, bid_date=TIME
    ),
    "threshold": _build_schema(increment=MONEY, maximum_bid_limit=MULTIPLIER),
    "product": _build_schema(
        product_id=ID,
        product_name=TEXT,
        product_line=TEXT,
        make_flag=FLAG,
        list_price=MONEY,
        sell_start_date=TIME,
        sell_end_date=TIME,
        discontinued_date=TIME,
        product_text=TEXT,
    ),
    "sales_order_header": _build_schema(
        sales_order_id=ID,
        order_date=TIME,
        customer_id=ID,
        ship_to_address_id=ID,
        online_order_flag=FLAG,
        sub_total=MONEY,
        total_due=MONEY,
        territory_id=ID,
        sales_person_id=ID,
        order_note=TEXT,
        booked_ts=TIME,
    ),
    "sales_customer": _build_schema(customer_id=ID, person_id=ID, store_id=ID),
    "sales_store": _build_schema(
        business_entity_id=ID, store_name=TEXT, sales_person_id=ID, store_profile=TEXT
    ),
    "person": _build_schema(
        business_entity_id=ID, person_type=TEXT, first_name=TEXT, last_name=TEXT
    ),
    "business_entity_address": _build_schema(
        business_entity_id=ID, address_id=ID, address_type=TEXT
    ),
    "address": _build_schema(
        address_id=ID,
        address_line=TEXT,
        city=TEXT,
        state_province_id=ID,
        latitude=DEGREES,
        longitude=DEGREES,
    ),
    "state_province": _build_schema(
        state_province_id=ID,
        state_name=TEXT,
        country_region_code=TEXT,
        country_name=TEXT,
        territory_id=ID,
    ),
    "sales_territory": _build_schema(
        territory_id=ID, territory_name=TEXT, country_region_code=TEXT
    ),
    "road_segment": _build_schema(
        segment_id=ID,
        from_junction_id=ID,
        to_junction_id=ID,
        one_way=FLAG,
        length_m=LongType(),
        drive_seconds=LongType(),
    ),
    "address_junction": _build_schema(address_id=ID, junction_id=ID),
}

# The auction jobs' outcome per request. The last four columns hold the values the request stored.
REQUEST_OUTCOME = _build_schema(
    request_id=ID,
    kind=TEXT,
    request_ts=TIME,
    product_id=ID,
    outcome=TEXT,
    error_code=IntegerType(),
    auction_id=ID,
    stored_amount=MONEY,
    initial_bid_price=MONEY,
    expire_date=TIME,
)

AUCTION_COLUMNS = SCHEMAS["auction"].fieldNames()
BID_COLUMNS = SCHEMAS["bid"].fieldNames()

# The catalogue, customer, address and order tables, which this library treats as read-only.
RETAIL_TABLES = (
    "product",
    "sales_order_header",
    "sales_customer",
    "sales_store",
    "person",
    "business_entity_address",
    "address",
    "state_province",
    "sales_territory",
)
