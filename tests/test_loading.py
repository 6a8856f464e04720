"""Tests for user loading and password hashing."""

import pytest
from pyspark.sql import functions as F

from rollbook.functions.passwords import DEMO_COST, bcrypt_hash
from rollbook.model import RESPONSES_SCHEMA, USERS_SCHEMA
from rollbook.operators.documents import parse_documents
from rollbook.plans.snapshots.quarantine import read_quarantine
from rollbook.plans.users import deliveries
from rollbook.plans.users.loading import (
    OnReject,
    RejectedInputError,
    UserLoader,
    load_users,
    get_users_table,
)
from rollbook.sources.tables import read_input
from tests.support import by_hand
from tests.support.compare import (
    assert_rows_equal,
    read_parquet_as_text,
    settings,
    table,
)
from tests.support.made_up import (
    PASSWORD,
    make_document,
    make_df,
    record,
    make_response,
)


def make_loader(spark, folder, on_reject=OnReject.SKIP_RECORD):
    return UserLoader(
        get_users_table(spark, f"{folder}/users"),
        f"{folder}/quarantine",
        DEMO_COST,
        on_reject,
    )


def assert_valid_hashes(pairs):
    """Assert that each (password, hash) pair verifies with a unique salt, and unhashable passwords have a null hash."""
    salts = []
    for password, password_hash in pairs:
        if password is None or "\0" in password:
            assert password_hash is None
        else:
            assert password_hash.startswith("$2a$04$") and by_hand.verify_password(
                password, password_hash
            )
            salts.append(password_hash[:29])
    assert len(set(salts)) == len(salts)


def test_load_users_matches_reference(spark, data_dir):
    last_id = max((row["id"] for row in table(data_dir, "stored_users")), default=0)
    expected = by_hand.expected_loaded_users(table(data_dir, "api_responses"), last_id)
    users = load_users(spark, data_dir)
    assert users.schema == USERS_SCHEMA
    without_passwords = users.drop("users_password")
    assert_rows_equal(
        without_passwords,
        [[row[name] for name in without_passwords.columns] for row in expected],
    )
    hashes = dict(users.select("id", "users_password").collect())
    assert_valid_hashes((row["users_password"], hashes[row["id"]]) for row in expected)


def test_rejects_are_quarantined_with_reasons_and_without_passwords(spark, tmp_path):
    doc_parts = make_document(record()).partition(PASSWORD)
    responses = [
        make_response(1, make_document(record(), record(address=None), 7)),
        make_response(2, doc_parts[0] + doc_parts[1]),
    ]
    make_loader(spark, tmp_path).append(
        make_df(spark, responses, RESPONSES_SCHEMA), "first"
    )
    rejects = read_quarantine(spark, f"{tmp_path}/quarantine")
    assert_rows_equal(
        rejects.selectExpr(
            "response_id",
            "pos",
            "reason",
            "missing[0]",
            "contains(payload, 'Aville')",
            "load",
        ),
        [
            (1, 1, "missing_fields", "address.coordinates", True, "first"),
            (1, 2, "missing_fields", "id", False, "first"),
            (2, None, "malformed", None, True, "first"),
        ],
    )
    assert PASSWORD not in read_parquet_as_text(tmp_path)


def test_append_is_idempotent_per_load_name(spark, tmp_path):
    responses = make_df(
        spark, [make_response(1, make_document(record(id=7)))], RESPONSES_SCHEMA
    )
    for load_name in ("monday", "tuesday", "monday"):
        make_loader(spark, tmp_path).append(responses, load_name)
    assert_rows_equal(
        make_loader(spark, tmp_path).table.read().select("id", "users_id"),
        [(1, 7), (2, 7)],
    )


def test_load_parses_each_body_once(spark, tmp_path, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda status: parse_count.add(1) or status
    ).asNondeterministic()

    def parse_and_count(documents, **options):
        return parse_documents(documents, **options).withColumn(
            "status", counting_udf("status")
        )

    monkeypatch.setattr("rollbook.plans.users.loading.parse_documents", parse_and_count)
    responses = make_df(
        spark,
        [make_response(n, make_document(record(), record())) for n in range(5)],
        RESPONSES_SCHEMA,
    )
    assert make_loader(spark, tmp_path).append(responses, "first").rows == 10
    assert parse_count.value == 5


def test_large_page_is_hashed_in_one_balanced_partition_per_core(spark, tmp_path):
    responses = make_df(
        spark,
        [make_response(1, make_document(*(record(id=n) for n in range(1, 101))))],
        RESPONSES_SCHEMA,
    )
    with settings(spark, shuffle_partitions=50):
        make_loader(spark, tmp_path).append(responses, "first")
        hashed = make_loader(spark, tmp_path)._typed_and_hashed(responses)
        assert_rows_equal(
            hashed.groupBy(F.shiftright("id", 33)).count(),
            [(partition_id, 25) for partition_id in range(4)],
        )
    assert_rows_equal(
        make_loader(spark, tmp_path).table.read().select("id", "users_id"),
        [(n, n) for n in range(1, 101)],
    )


def test_fail_policy_raises_before_writing(spark, tmp_path):
    strict_loader = make_loader(spark, tmp_path, OnReject.FAIL)
    with pytest.raises(RejectedInputError):
        strict_loader.append(
            make_df(
                spark, [make_response(1, make_document(record(), {}))], RESPONSES_SCHEMA
            ),
            "first",
        )
    assert strict_loader.table.read().isEmpty()
    assert (
        strict_loader.append(
            make_df(
                spark, [make_response(1, make_document(record()))], RESPONSES_SCHEMA
            ),
            "first",
        ).last_id
        == 1
    )
    assert read_quarantine(spark, strict_loader.quarantine).isEmpty()


def test_hashes_delivery_passwords(spark, data_dir):
    passwords = {
        row["record_id"]: (row["person"] or {}).get("password")
        for row in table(data_dir, "user_records")
    }
    hashed = deliveries.hash_passwords(spark, data_dir)

    def expected_hash_metadata(password):
        if password is None or "\0" in password:
            return "missing" if password is None else "rejected", None, None
        return "hashed", "$2a$04$", 60

    assert_rows_equal(
        hashed.drop("password_hash"),
        [
            (record_id, *expected_hash_metadata(password))
            for record_id, password in passwords.items()
        ],
    )
    assert_valid_hashes(
        (passwords[row.record_id], row.password_hash) for row in hashed.collect()
    )


def test_hashed_deliveries_contain_no_plaintext_passwords(spark, odd_dir, tmp_path):
    deliveries.write_with_hashed_passwords(
        read_input(spark, odd_dir, "user_records"), f"{tmp_path}/out", DEMO_COST
    )
    assert PASSWORD not in read_parquet_as_text(tmp_path)


def test_bcrypt_default_cost_wrong_password_and_invalid_cost(spark):
    (password_hash,) = spark.range(1).select(bcrypt_hash(F.lit(PASSWORD))).first()
    assert password_hash.startswith("$2a$10$")
    assert by_hand.verify_password(
        PASSWORD, password_hash
    ) and not by_hand.verify_password(PASSWORD + "!", password_hash)
    with pytest.raises(ValueError):
        bcrypt_hash(F.lit(PASSWORD), cost=3)


def test_verify_password_matches_published_bcrypt_vectors():
    # Public bcrypt test vectors, not real credentials.
    assert by_hand.verify_password(
        "", "$2a$06$DCq7YPn5Rq63x1Lad4cll.TV4S6ytwfsfvkgY8jIucDrjc8deX1s."
    )
    assert by_hand.verify_password(
        "abc", "$2a$06$If6bvum7DFjUnE9p2uDeDu0YHzrHM6tf.iqN8.yx.jNN1ILEf7h0i"
    )
    assert by_hand.verify_password(
        "U*U*", "$2a$05$CCCCCCCCCCCCCCCCCCCCC.VGOzA784oUp/Z0DY336zx7pLYAy0lwK"
    )
