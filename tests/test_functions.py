"""Fuzz tests comparing Spark expressions with plain Python on thousands of synthetic strings."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.functions.labels import first_matching_term
from rollbook.functions.sql import parse_number, string_array_literal
from rollbook.functions.text import (
    normalize_text,
    mask,
    redact_json_key,
    repair_widened_bytes,
    split_lines,
)
from rollbook.model import DOUBLE, INT, LONG
from rollbook.operators.documents import parse_documents
from rollbook.sources.flat_csv import explode_csv_cells, write_csv
from rollbook.sources.text_files import read_flat_files
from tests.support import by_hand
from tests.support.compare import assert_rows_equal
from tests.support.made_up import make_df, widened, widened_bytes

CSV_FRAGMENTS = [
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "\0",
    "#",
    "a",
    "é",
    "🏠",
    "\N{LINE SEPARATOR}",
]


def random_texts(fragments, count=2000, longest=8):
    rng = random.Random(11)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def random_json(rng, depth):
    container_type = rng.choice([dict, list, None]) if depth else None
    if container_type is None:
        return rng.choice(
            [None, True, False, 0, -7, 2**70, 0.25, "", "{}", "null", "é\n"]
        )
    children = [random_json(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return (
        dict(zip(rng.sample(["a", "A", "", "0", "a.0", "_"], 3), children))
        if container_type is dict
        else children
    )


def assert_expression_matches(spark, texts, expression, reference_fn):
    df = make_df(spark, [(text,) for text in texts], "text string")
    assert_rows_equal(
        df.select("text", expression), [(text, reference_fn(text)) for text in texts]
    )


def test_split_lines(spark):
    assert_expression_matches(
        spark, random_texts(CSV_FRAGMENTS), split_lines(F.col("text")), by_hand.lines
    )


def test_mask(spark):
    assert_expression_matches(
        spark,
        [None, *random_texts("aZ09-é🏠*\n٣", longest=14)],
        mask(F.col("text")),
        by_hand.masked,
    )


def test_normalize_text(spark):
    texts = random_texts(" \taAÉİ\N{KELVIN SIGN}\0🏠")
    assert_expression_matches(
        spark,
        texts,
        normalize_text(F.col("text")),
        lambda text: text.strip(" ").encode().lower().decode(),
    )


def test_repair_widened_bytes(spark):
    boundary_bytes = widened_bytes(
        bytes.fromhex("80 8f 90 9f a0 bf c0 c1 c2 df e0 ed ef f0 f4 f5 fe ff")
    )
    texts = random_texts(
        [*boundary_bytes, *map(widened, "é東🏠"), "a", "🏠"], count=20_000, longest=4
    )
    assert_expression_matches(
        spark, texts, repair_widened_bytes(F.col("text")), by_hand.repaired
    )


def test_operating_system_detection(spark):
    texts = random_texts(
        [
            *by_hand.OPERATING_SYSTEMS,
            "wINDOWS",
            " nt",
            "l",
            "İ",
            "ı",
            "i",
            "nux",
            "pad",
            "\n",
        ],
        longest=4,
    )
    assert_expression_matches(
        spark,
        texts,
        first_matching_term(F.col("text"), by_hand.OPERATING_SYSTEMS, "Other"),
        by_hand.system,
    )


def test_parse_number(spark):
    texts = random_texts(
        [*"019+-. e", "2147483647", "2147483648", "922337203685477580", "7", "8", "d"],
        10_000,
        4,
    )
    dtypes = (INT, LONG, DOUBLE)
    parsed = F.struct(*(F.expr(parse_number("text", dtype)) for dtype in dtypes))
    assert_expression_matches(
        spark,
        texts,
        parsed,
        lambda text: [by_hand.try_cast_number(text, dtype) for dtype in dtypes],
    )


def test_string_literals_round_trip_through_sql_parser(spark):
    texts = random_texts(
        [*CSV_FRAGMENTS, "'", "${env:HOME}", "%", "_", "u0041", "--", "/*"], count=300
    )
    assert spark.range(1).selectExpr(string_array_literal(texts)).first()[0] == texts


def test_csv_round_trip_with_multiple_part_files(spark, tmp_path):
    cells = random_texts(CSV_FRAGMENTS)
    header = [" a", ' A"\n']
    rows = [cells[n : n + 2] for n in range(0, len(cells), 2)]
    write_csv(
        make_df(spark, [(row,) for row in rows], "cells array<string>"),
        header,
        f"{tmp_path}/ETL_2025-02-27",
        200,
    )
    parts = [
        by_hand.csv_rows(file.read_bytes().decode())
        for file in tmp_path.glob("ETL_*/*.csv")
    ]
    assert all(part[0] == header and len(part) <= 101 for part in parts)
    assert sorted(row for part in parts for row in part[1:]) == sorted(rows)
    actual_cells = (
        explode_csv_cells(read_flat_files(spark, str(tmp_path)))
        .filter("NOT heading")
        .drop("heading")
    )
    assert_rows_equal(actual_cells, [(n % 2 + 1, cell) for n, cell in enumerate(cells)])


def test_single_column_csv_preserves_blank_rows(spark, tmp_path):
    df = make_df(
        spark, [([cell],) for cell in (None, "", " ", "a")], "cells array<string>"
    ).coalesce(1)
    write_csv(df, [""], f"{tmp_path}/out")
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == [
        '""\n""\n""\n \na\n'
    ]


def test_variant_leaf_extraction(spark):
    rng = random.Random(2)
    texts = [
        json.dumps({"k": random_json(rng, 9), "_": random_json(rng, 2)})
        for _ in range(1000)
    ]
    leaf_to_struct = f"l -> struct(l.path, {variants.kind('l.value')}, {variants.scalar_text('l.value')})"
    assert_expression_matches(
        spark,
        texts,
        F.expr(
            f"sort_array(transform({variants.leaves('parse_json(text)')}, {leaf_to_struct}))"
        ),
        lambda text: sorted(
            (p, by_hand.kind(v), by_hand.text(v))
            for p, v in by_hand.leaves(by_hand.try_parse_json(text))
        ),
    )


def test_malformed_json_detection_matches_python(spark):
    bodies = random_texts(
        [*'{}[],:" \n1', '{"users":[1]}', "true", "01", "-", "1.", "\\", "//"], 5000, 4
    )
    parsed = parse_documents(
        make_df(spark, [(body,) for body in bodies], "body string")
    )
    assert_rows_equal(
        parsed.selectExpr("body", "status = 'malformed'"),
        [(b, by_hand.try_parse_json(b) is None) for b in bodies],
    )


def test_password_is_redacted_at_every_truncation_point(spark):
    document = '{"users":[{"password" :\n"§\\"§\\\\", "id":1},{"password":777}]}'
    redacted = redact_json_key(F.col("text"), "password")
    assert_expression_matches(
        spark,
        [document[:end] for end in range(len(document))],
        redacted.rlike("[§7]"),
        lambda _: False,
    )
    expected = (
        '{"users":[{"password" :\n"[redacted]", "id":1},{"password":"[redacted]"}]}'
    )
    assert_expression_matches(spark, [document], redacted, lambda _: expected)
