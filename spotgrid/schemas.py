"""Fixed schemas of the raw tables and the fact tables."""

from pyspark.sql import types as T

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("row_limit", T.IntegerType()),
    T.StructField("response_id", T.LongType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MARKET_RECORDS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("price_area", T.StringType()),
    T.StructField("production_type", T.StringType()),
    T.StructField("production_mwh", T.DoubleType()),
    T.StructField("co2_per_kwh", T.DoubleType()),
    T.StructField("spot_price_eur", T.DoubleType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

HOURLY_FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("price_area", T.StringType()),
    T.StructField("production_type", T.StringType()),
    T.StructField("production_mwh", T.DoubleType()),
    T.StructField("price_eur", T.DoubleType()),
    T.StructField("source_topic", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Topic names and the dataset each one carries.
PRICE_TOPIC = "elspot_topic"
PRODUCTION_TOPIC = "declaration_topic"
PRICE_DATASET = "Elspotprices"
PRODUCTION_DATASET = "DeclarationProduction"
TOPIC_OF_DATASET = {PRICE_DATASET: PRICE_TOPIC, PRODUCTION_DATASET: PRODUCTION_TOPIC}
