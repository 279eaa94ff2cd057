"""Inspect landed API responses before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when
from pyspark.sql.types import MapType, StringType, VariantType

from tickloom.functions import payloads
from tickloom.functions.clock import utc_date
from tickloom.plans.ingest.decoding import decode_responses
from tickloom.sources.schemas import PAYLOADS
from tickloom.sources.tables import scan_table


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every landed response `ok`, `quota` or `error`."""
    responses = scan_table(spark, data_dir, "api_responses")
    return responses.select(
        "response_id", "feed", "status", payloads.response_outcome().alias("outcome")
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses a load would accept or reject, by feed, UTC day and rejection reason."""
    decoded = decode_responses(scan_table(spark, data_dir, "api_responses"))
    verdict = coalesce("reason", lit("accepted")).alias("verdict")
    return decoded.groupBy(
        "feed", utc_date("fetched_at").alias("fetch_date"), verdict
    ).agg(count("*").alias("response_count"), F.min("response_id").alias("example_id"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's observed top-level fields and JSON types, with counts and first and last seen times.

    This exposes a new field name or type before it silently turns a raw column into nulls.
    """
    payloads.allow_duplicate_json_keys(spark)
    members = payloads.extract_valid_object(col("document")).try_cast(
        MapType(StringType(), VariantType())
    )
    observed_fields = (
        scan_table(spark, data_dir, "api_responses")
        .withColumn(
            "document",
            payloads.parse_with_sentinel(
                payloads.successful_response_body(), VariantType()
            ),
        )
        .select("feed", "fetched_at", explode(members).alias("member", "value"))
        .groupBy("feed", "member", payloads.json_type("value").alias("json_type"))
        .agg(
            count("*").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    schema_checks = [
        when(col("feed") == feed, col("member").isin(schema.names))
        for feed, schema in PAYLOADS.items()
    ]
    is_declared = coalesce(*schema_checks, lit(False)).alias("is_declared")
    return observed_fields.select(
        "feed",
        "member",
        "json_type",
        is_declared,
        "response_count",
        "first_seen",
        "last_seen",
    )
