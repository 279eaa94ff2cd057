"""Load responses with schema validation, and replay quarantined responses with schema corrections."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DoubleType

from tickloom.functions import payloads
from tickloom.market import BITCOIN_FEED, FEEDS, FX_FEED, GOLD_FEED
from tickloom.plans.ingest.decoding import RAW_TABLES, get_accepted_rows
from tickloom.session import materialize, run_concurrently
from tickloom.sources.schemas import PAYLOADS, TABLES
from tickloom.sources.store import MergeTable
from tickloom.sources.tables import stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import run_stream

Corrections = Mapping[str, Mapping[str, bool]]

REQUIRED_FIELDS = {BITCOIN_FEED: "USD", GOLD_FEED: "price", FX_FEED: "timestamp"}
CORRECTIONS: Corrections = {
    feed: {"ignore_case": True, "quoted_numbers": True} for feed in FEEDS
}

QUARANTINE = "quarantine/replayable_responses"
OUTCOME_SCHEMA = (
    "response_id bigint, outcome string, required_value double, create_at_bi timestamp"
)


def replay_quarantined_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarantine_dir: str | None = None,
    corrections: Corrections = CORRECTIONS,
) -> DataFrame:
    """Load new responses whose required field is numeric, then replay the quarantine with `corrections`.

    `corrections` can enable `ignore_case` (for field names) and `quoted_numbers` per feed. Recovered responses
    are appended to their feed's table and removed from the quarantine, which is stored in `quarantine_dir` or,
    by default, alongside the tables. Returns each response as `loaded`, `recovered` or `quarantined`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    quarantine_warehouse = Warehouse.at(spark, quarantine_dir or warehouse.root)
    quarantine = quarantine_warehouse.merge_table(
        QUARANTINE, f"{TABLES['api_responses'].toDDL()}, reason string"
    )

    def load_batch(responses: DataFrame, load_id: str) -> None:
        validated = _store_valid_responses(
            warehouse, validate_responses(responses, {}), "loaded", f"checked-{load_id}"
        )
        quarantine.append(validated.filter("reason IS NOT NULL"), load_id)

    if _is_replaying(warehouse, quarantine):
        replay_quarantine(warehouse, quarantine, corrections)
    response_stream = stream_table(spark, data_dir, "api_responses").filter(
        col("feed").isin(*FEEDS)
    )
    run_stream(response_stream, warehouse, "checked_responses", load_batch)
    replay_quarantine(warehouse, quarantine, corrections)

    quarantined = quarantine.read().select(
        "response_id", "feed", lit("quarantined").alias("outcome"), "reason"
    )
    return quarantined.unionByName(
        _read_stored_rows(warehouse).filter("outcome IS NOT NULL"),
        allowMissingColumns=True,
    )


def replay_quarantine(
    warehouse: Warehouse, quarantine: MergeTable, corrections: Corrections
) -> None:
    """Move the responses that match the corrected schemas from the quarantine to their tables.

    The load ID is derived from the quarantine's version, so an interrupted replay resumes. Exactly the rows
    written by that load are removed from the quarantine, even if the corrections changed between attempts.
    """
    load_id = _replay_id(quarantine)
    quarantined = quarantine.read().withColumnRenamed("reason", "earlier_reason")
    validated = _store_valid_responses(
        warehouse, validate_responses(quarantined, corrections), "recovered", load_id
    )
    remaining = validated.join(
        _read_stored_rows(warehouse, load_id), "response_id", "left_anti"
    )
    quarantine.commit(
        remaining.withColumn("reason", coalesce("reason", "earlier_reason")), load_id
    )


def validate_responses(responses: DataFrame, corrections: Corrections) -> DataFrame:
    """Add a typed payload column named after each feed, and each response's `required_value` or rejection `reason`."""
    payloads.allow_duplicate_json_keys(responses.sparkSession)

    def decode_payload(
        feed: str, ignore_case: bool = False, quoted_numbers: bool = False
    ) -> tuple[Column, Column]:
        members = {}
        typed_fields = []
        matches_feed = col("feed") == feed
        for field in PAYLOADS[feed]:
            members[field.name] = payloads.get_member(
                col("members"), field, ignore_case, quoted_numbers
            )
            typed_fields.append(
                payloads.cast_member(
                    members[field.name], field.dataType, quoted_numbers
                ).alias(field.name)
            )
        required_value = payloads.cast_member(
            members[REQUIRED_FIELDS[feed]], DoubleType()
        )
        return when(matches_feed, struct(*typed_fields)), when(
            matches_feed, required_value
        )

    decoded_by_feed = {
        feed: decode_payload(feed, **corrections.get(feed, {})) for feed in FEEDS
    }
    reason = (
        when(payloads.response_outcome() != payloads.OK, "failed_call")
        .when(col("members").isNull(), "unreadable_body")
        .when(col("required_value").isNull(), "schema_mismatch")
    )
    return (
        responses.withColumn(
            "members",
            payloads.parse_object_members(payloads.successful_response_body()),
        )
        .withColumn("members", payloads.member_entries(col("members")))
        .withColumns({feed: payload for feed, (payload, _) in decoded_by_feed.items()})
        .withColumn(
            "required_value",
            coalesce(
                *(required_value for _, required_value in decoded_by_feed.values())
            ),
        )
        .withColumn("reason", reason)
        .drop("members")
    )


def _store_valid_responses(
    warehouse: Warehouse, validated: DataFrame, outcome: str, load_id: str
) -> DataFrame:
    validated = materialize(validated.withColumn("outcome", lit(outcome)))
    append_tasks = (
        partial(
            warehouse.append_table(name).append,
            get_accepted_rows(validated, feed, "outcome", "required_value"),
            load_id,
        )
        for feed, name in RAW_TABLES.items()
    )
    run_concurrently(warehouse.spark, append_tasks)
    return validated


def _read_stored_rows(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    tables = {
        feed: warehouse.append_table(name, OUTCOME_SCHEMA).read(load_id)
        for feed, name in RAW_TABLES.items()
    }
    return reduce(
        DataFrame.union,
        (df.withColumn("feed", lit(feed)) for feed, df in tables.items()),
    )


def _replay_id(quarantine: MergeTable) -> str:
    return f"replay-{quarantine.version()}"


def _is_replaying(warehouse: Warehouse, quarantine: MergeTable) -> bool:
    return any(
        warehouse.append_table(name).has_begun(_replay_id(quarantine))
        for name in RAW_TABLES.values()
    )
