"""Keys and explicit schemas of the input tables.

Whenever any part of a booking is saved, the source resends the whole booking on three feeds:
one header row, one row per country and one row per tag. Rows with the same booking key and
``modified_at`` form one *version*. ``row_seq`` is the order in which rows were fetched, and is the
tiebreaker for deduplication.

Schemas are always declared, never inferred: inference would turn tenant ``0042`` into the number 42.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Booking numbers are not unique across tenants, so every key includes the tenant. The number comes first
# because Spark sorts fastest when the leading key column has high cardinality.
BOOKING_KEY = ["enquiry_no", "tenant_id"]
VERSION_KEY = [*BOOKING_KEY, "modified_at"]

# Payload fields of each feed, in the order used by the sources and for fingerprinting.
HEADER_FIELDS = [
    StructField("client_code", StringType()),
    StructField("tour_type", StringType()),
    StructField("tour_generic_code", StringType()),
    StructField("departure_date", DateType()),
    StructField("return_date", DateType()),
    StructField("enquiry_date", DateType()),
    StructField("converted_to_quote_date", DateType()),
    StructField("booking_date", DateType()),
    StructField("booking_value", MONEY),
    StructField("no_of_pax", LongType()),
]
COUNTRY_FIELDS = [
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
    StructField("booking_value", MONEY),
    StructField("no_of_pax", LongType()),
]
TAG_FIELDS = [
    StructField("tag_name", StringType()),
    StructField("booking_value", MONEY),
    StructField("no_of_pax", LongType()),
]
HEADER_COLUMNS = [field.name for field in HEADER_FIELDS]
COUNTRY_COLUMNS = [field.name for field in COUNTRY_FIELDS]
TAG_COLUMNS = [field.name for field in TAG_FIELDS]

FEED_KEY_FIELDS = [
    StructField("row_seq", LongType()),
    StructField("tenant_id", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("enquiry_no", LongType()),
]
HEADER_FEED = StructType(
    [*FEED_KEY_FIELDS, *HEADER_FIELDS, StructField("children_only", BooleanType())]
)
COUNTRY_FEED = StructType([*FEED_KEY_FIELDS, *COUNTRY_FIELDS])
TAG_FEED = StructType([*FEED_KEY_FIELDS, *TAG_FIELDS])
FEEDS = {"header": HEADER_FEED, "country": COUNTRY_FEED, "tag": TAG_FEED}
# Union schema of all three feeds, with ``feed`` as the discriminator column.
MIXED_FEED = StructType(
    [
        StructField("feed", StringType()),
        *HEADER_FEED,
        COUNTRY_FEED["country_code"],
        COUNTRY_FEED["country_name"],
        TAG_FEED["tag_name"],
    ]
)

RAW_FEED_ROWS = StructType(
    [
        StructField("row_seq", LongType()),
        StructField("tenant_id", StringType()),
        StructField("feed", StringType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

TENANTS = StructType(
    [StructField("tenant_id", StringType()), StructField("db_type", StringType())]
)

RUN_LOG = StructType(
    [
        StructField("seq_no", LongType()),
        StructField("tenant_id", StringType()),
        StructField("process_name", StringType()),
        StructField("last_run_datetime", TimestampType()),
        StructField("updated_datetime", TimestampType()),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("tenant_id", StringType()),
        StructField("snapshot_date", DateType()),
        StructField("measure_name", StringType()),
        StructField("months_ahead", IntegerType()),
        StructField("tour_type", StringType()),
        StructField("tour_generic_code", StringType()),
        StructField("country_code", StringType()),
        StructField("tag_names", ArrayType(StringType())),
    ]
)

SNAPSHOT_FOLDERS = StructType(
    [
        StructField("tenant_id", StringType()),
        StructField("table_name", StringType()),
        StructField("entry_name", StringType()),
        StructField("is_folder", BooleanType()),
        StructField("has_data", BooleanType()),
    ]
)

QUESTIONS = StructType(
    [
        StructField("question_id", LongType()),
        StructField("tenant_id", StringType()),
        StructField("question", StringType()),
    ]
)

QUESTION_PHRASES = StructType(
    [
        StructField("phrase_id", LongType()),
        StructField("phrase", StringType()),
        StructField("kind", StringType()),
        StructField("meanings", ArrayType(StringType())),
    ]
)
