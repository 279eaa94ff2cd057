"""Test ingestion of raw API responses. The malformed bodies are synthetic test data."""

import json
import random
from contextlib import suppress

from tests.comparison import sorted_rows, sorted_values
from tests.tables import append_tables, response_row, utc
from tickloom.market import QUOTA_MESSAGE
from tickloom.plans.ingest.inspection import payload_schema_drift
from tickloom.plans.ingest.loads import (
    ingest_bitcoin_quotes,
    ingest_fx_snapshots,
    ingest_gold_quotes,
    snapshot_store,
)
from tickloom.plans.marts.rebuilds import btc_price_hr
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"USD": 1}]',
    '{"USD": 1',
    '{"USD": 1} x',
    '{"USD": 1}{"USD": 2}',
    '{"USD": 1},{"USD": 2}',
    '{"USD": 1}}',
    '{"USD": 1}]',
    '{"USD": 1}]}',
    '{"USD": 1},',
    '{"USD": 1,}',
    "{'USD': 1}",
    "{USD: 1}",
    '{"USD": NaN}',
    '{"USD": 01}',
    '{"USD": 1, "other": [1,}',
    '{"USD": 1, "other": "\\q"}',
    "<html></html>",
]


def test_ingests_only_successful_responses_with_single_json_object(spark, tmp_path):
    responses = [
        response_row(response_id, "bitcoin", body)
        for response_id, body in enumerate(INVALID_JSON_OBJECTS)
    ] + [
        response_row(100, "bitcoin", {"USD": 1}, status=399),
        response_row(101, "bitcoin", {"USD": 1}, status=400),
        response_row(102, "bitcoin", {"USD": 1}, status=None),
        response_row(103, "bitcoin", QUOTA_MESSAGE, status=403),
        response_row(104, "bitcoin", None),
        response_row(105, "gold", {"USD": 1}),
    ]
    raw_df = ingest_bitcoin_quotes(
        spark, append_tables(tmp_path, api_responses=responses), str(tmp_path / "out")
    )
    assert sorted_values(raw_df, "response_id") == [100]
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine/responses"),
        "response_id",
        "body",
        "reason",
    ) == [
        *(
            (response_id, body, "not_one_json_object")
            for response_id, body in enumerate(INVALID_JSON_OBJECTS)
        ),
        (101, '{"USD": 1}', "failed_call"),
        (102, '{"USD": 1}', "timed_out"),
        (103, QUOTA_MESSAGE, "quota_refused"),
        (104, None, "no_body"),
    ]


def test_type_mismatch_nulls_only_the_affected_column(spark, tmp_path):
    cases = {
        ' \n{\n "USD": 34686.76,\t"THB": 1e3}\r\n': (34686.76, 1000.0),
        '{"USD": "1.5", "THB": 2}': (None, 2.0),
        '{"USD": true, "THB": [2]}': (None, None),
        '{"usd": 1, "meta": {"USD": 1}}': (None, None),
        '{"USD": 1, "USD": 2, "THB": 3, "THB": "x"}': (2.0, None),
        '{"USD": 1, "USD": null, "THB": {"a": 1, "a": 2}}': (None, None),
        '{"USD": 123456789012345678901234567890, "THB": 0.30000000000000004}': (
            1.2345678901234568e29,
            0.1 + 0.2,
        ),
        "{}": (None, None),
    }
    data_dir = append_tables(
        tmp_path,
        api_responses=[
            response_row(response_id, "bitcoin", body)
            for response_id, body in enumerate(cases)
        ],
    )
    actual = sorted_rows(
        ingest_bitcoin_quotes(spark, data_dir), "response_id", "usd", "thb"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def generate_corrupted_bodies(count):
    rng = random.Random(8)
    valid_body = '{"USD": [true, 7], "meta": {"a": [1, {"b": null}], "s": "x\\u00e9\\n"}, "THB": -2e3, "USD": 1.5}'
    fragments = [
        *'{}[],:"\\ \n0-.e\x00\x0cé',
        "null",
        ",null]}",
        '"USD"',
        '],"items":[',
        "/**/",
        "",
    ]
    for _ in range(count):
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([rng.randrange(len(body) + 1)] * 4 + [len(body)])
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.choice([0, 1, 1, 9]) :]
            )
        yield body


def test_parsing_corrupted_bodies_matches_strict_json_parser(spark, tmp_path):
    bodies = [
        *generate_corrupted_bodies(20_000),
        '{"a": 1}],"items":[{"USD": 2}',
        '{"a": ' + "[" * 100_000,
    ]
    expected = []
    for response_id, body in enumerate(bodies):
        with suppress(ValueError, RecursionError):
            if isinstance(payload := json.loads(body), dict):
                prices = (payload.get(currency) for currency in ("USD", "THB"))
                expected.append(
                    (
                        response_id,
                        *(
                            price if type(price) in (int, float) else None
                            for price in prices
                        ),
                    )
                )
    data_dir = append_tables(
        tmp_path,
        api_responses=[
            response_row(response_id, "bitcoin", body)
            for response_id, body in enumerate(bodies)
        ],
    )
    actual = sorted_rows(
        ingest_bitcoin_quotes(spark, data_dir), "response_id", "usd", "thb"
    )
    assert [bodies[row[0]] for row in set(actual) ^ set(expected)] == []
    drift_df = payload_schema_drift(spark, data_dir)
    assert sum(sorted_values(drift_df, "response_count")) == sum(
        len(json.loads(bodies[row[0]])) for row in expected
    )


def test_gold_ingest_enforces_field_types_and_uses_logical_time(spark, tmp_path):
    body = '{"timestamp": 17.0, "open_time": 17, "metal": " xau", "symbol": {"b": 1, "a": true}, "exchange": 1.5}'
    data_dir = append_tables(
        tmp_path,
        api_responses=[
            response_row(1, "gold", body, at="2024-03-05 01:05:07.5", exchange="asked")
        ],
    )
    columns = "timestamp", "open_time", "metal", "symbol", "exchange", "create_at_bi"
    assert sorted_rows(ingest_gold_quotes(spark, data_dir), *columns) == [
        (None, 17, " xau", '{"b":1,"a":true}', "1.5", utc("2024-03-05 01:00"))
    ]


def test_loads_append_idempotently_emit_events_once_and_feed_downstream_job(
    spark, tmp_path
):
    data_dir = append_tables(
        tmp_path, api_responses=[response_row(1, "bitcoin", {"USD": 5}, exchange="A")]
    )
    output_dir = str(tmp_path / "out")
    initial_files = ingest_bitcoin_quotes(
        spark, data_dir, output_dir, "one"
    ).inputFiles()
    assert ingest_bitcoin_quotes(spark, data_dir, output_dir, "one").count() == 1
    raw_df = ingest_bitcoin_quotes(spark, data_dir, output_dir, "two")
    assert raw_df.count() == 2 and set(initial_files) < set(raw_df.inputFiles())
    assert (
        sorted_rows(scan_table(spark, output_dir, "feed_events"), "feed", "exchange")
        == [("bitcoin", "A")] * 2
    )
    assert sorted_values(btc_price_hr(spark, output_dir), "price") == [5.0]


def test_fx_snapshot_upsert_keeps_latest_response_per_second(spark, tmp_path):
    def ingest_batch(batch_name, *records):
        responses = [
            response_row(response_id, "exchange_rate", body, at=fetched_at)
            for response_id, fetched_at, body in records
        ]
        return ingest_fx_snapshots(
            spark,
            append_tables(tmp_path / batch_name, api_responses=responses),
            str(tmp_path),
        )

    ingest_batch(
        "first",
        (1, "2024-03-05 01:00:05.5", {"rates": {"THB": 35, "EUR": 0.9}}),
        (2, "2024-03-05 02:00:05.5", {"license": "small print", "rates": [1]}),
    )
    rates_df = ingest_batch(
        "second",
        (3, "2024-03-05 01:00:05.5", '{"rates": {"THB": 1, "THB": 36, "thb": "36"}}'),
        (4, "2024-03-05 02:00:05.1", {"rates": {"THB": 1}}),
    )
    assert sorted_rows(rates_df, "response_id", "currency", "rate") == [
        (2, None, None),
        (3, "THB", 36.0),
        (3, "thb", None),
    ]
    assert sorted_values(
        snapshot_store(Warehouse.at(spark, str(tmp_path))).read(), "license"
    ) == [None, "small print"]
    event_file_names = sorted_values(
        scan_table(spark, str(tmp_path), "feed_events"), "file_name"
    )
    assert set(event_file_names) == set(sorted_values(rates_df, "snapshot_name"))


def test_schema_drift_counts_duplicate_key_once_using_last_type(spark, tmp_path):
    body = '{"USD": 1, "USD": "1", "": null, "a.b": [], "meta": {"x": 1, "x": 2}, "ok": false, "THB": -2e3}'
    responses = [
        response_row(response_id, "bitcoin", text)
        for response_id, text in enumerate([body, *INVALID_JSON_OBJECTS])
    ]
    drift_df = payload_schema_drift(
        spark, append_tables(tmp_path, api_responses=responses)
    )
    assert sorted_rows(
        drift_df, "member", "json_type", "is_declared", "response_count"
    ) == [
        ("", "null", False, 1),
        ("THB", "number", True, 1),
        ("USD", "string", True, 1),
        ("a.b", "array", False, 1),
        ("meta", "object", False, 1),
        ("ok", "boolean", False, 1),
    ]
