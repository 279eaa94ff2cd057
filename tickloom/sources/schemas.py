"""Schema definitions for provider payloads and input tables."""

from pyspark.sql.types import (
    ArrayType,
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

from tickloom.market import BITCOIN_FEED, FX_FEED, GOLD_FEED, KARATS

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
INSTANT = TimestampType()

GRAM_COLUMNS = {karat: f"price_gram_{karat}k" for karat in KARATS}


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _with_load_time(payload_schema: StructType) -> StructType:
    return StructType([*payload_schema, StructField("create_at_bi", INSTANT)])


PAYLOADS = {
    BITCOIN_FEED: _struct(USD=NUMBER, THB=NUMBER),
    GOLD_FEED: _struct(
        timestamp=INTEGER,
        metal=TEXT,
        currency=TEXT,
        exchange=TEXT,
        symbol=TEXT,
        prev_close_price=NUMBER,
        open_price=NUMBER,
        low_price=NUMBER,
        high_price=NUMBER,
        open_time=INTEGER,
        price=NUMBER,
        ch=NUMBER,
        chp=NUMBER,
        ask=NUMBER,
        bid=NUMBER,
        **dict.fromkeys(GRAM_COLUMNS.values(), NUMBER),
    ),
    FX_FEED: _struct(
        disclaimer=TEXT,
        license=TEXT,
        timestamp=INTEGER,
        base=TEXT,
        rates=ArrayType(_struct(currency=TEXT, rate=NUMBER)),
    ),
}

TABLES = {
    "raw_bitcoin": _struct(usd=NUMBER, thb=NUMBER, create_at_bi=INSTANT, exchange=TEXT),
    "raw_gold": _with_load_time(PAYLOADS[GOLD_FEED]),
    "fx_snapshots": _with_load_time(PAYLOADS[FX_FEED]),
    "api_responses": _struct(
        response_id=INTEGER,
        feed=TEXT,
        exchange=TEXT,
        key_number=IntegerType(),
        status=IntegerType(),
        body=TEXT,
        fetched_at=INSTANT,
        logical_time=INSTANT,
    ),
    "feed_events": _struct(
        event_id=INTEGER, feed=TEXT, exchange=TEXT, emitted_at=INSTANT, file_name=TEXT
    ),
    "price_anchors": _struct(anchor_id=INTEGER, symbol=TEXT, anchor_at=INSTANT),
    "report_schedules": _struct(
        schedule_id=INTEGER,
        exchange=TEXT,
        earliest=INSTANT,
        latest=INSTANT,
        catchup=BooleanType(),
        last_end=INSTANT,
    ),
    "export_list": _struct(table_name=TEXT, sheet_name=TEXT),
    "report_allow_list": _struct(table_name=TEXT),
}
