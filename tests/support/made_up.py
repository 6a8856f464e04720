"""Test data builders. All people, passwords, numbers and corrupted strings here are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import model

SCHEMAS = {
    "api_responses": model.RESPONSES_SCHEMA,
    "stored_users": model.USERS_SCHEMA,
    "user_records": model.DELIVERIES_SCHEMA,
    "flat_files": model.FLAT_FILES_SCHEMA,
    "report_files": model.REPORT_FILES_SCHEMA,
    "summary_lines": model.ARCHIVE_SCHEMA,
}
# Dummy password, used only in tests.
PASSWORD = "made-up-secret"
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "null",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "#hash",
    ],
    *[
        "Bogotá",
        "東京",
        "🏠",
        "ﾄﾂﾃ",
        '\0 "',
        "{}",
        "[1]",
        "true",
        "${spark.app.id}",
        "it's",
        "x" * 40_000,
    ],
]
EDGE_CASE_NUMBERS = [
    *[
        0,
        -1,
        30.9,
        -30.9,
        2**31,
        2**53 + 1,
        2**63,
        True,
        False,
        None,
        [1],
        {"amount": 1},
        "29",
        " 29 ",
        "+7",
        "-.5",
    ],
    *["5.", "1e2", "1e999", "30.99999999999999999999"],
    *["", "70,5", "NaN", "Infinity", "12d", "0x1F", "true", "٣", "7\n"],
]
USER_AGENTS = [
    None,
    "",
    "WINDOWS nt 10",
    "Windows  NT",
    "Android; Linux",
    "iPad iPhone",
    "LİNUX",
    "ıPhone",
    "x\nMacintosh",
]
GENDERS = [
    "male",
    "female",
    "female",
    "male",
    "Male",
    " female ",
    "OTHER",
    "male\t",
    "",
    "null",
    None,
    "a,b",
]


def day(offset):
    return date(2025, 2, 27) + timedelta(offset)


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_tables(folder, **tables):
    """Write each input table to Parquet from a list of dicts. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_parquet_file(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def record(**overrides):
    """Build a user record with all required keys, applying any overrides."""
    address = {"city": "Aville", "coordinates": {"lat": 1.5, "lng": "-2.25"}}
    required = {
        "id": 1,
        "age": 30,
        "height": 170.5,
        "weight": 70,
        "hair": {},
        "bank": {},
        "crypto": {},
    }
    return {
        **required,
        "address": address,
        "company": {"address": address},
        "password": PASSWORD,
        **overrides,
    }


def make_document(*records, **extra_fields):
    return json.dumps({"users": records, **extra_fields})


def make_response(response_id, body, on=0, feed=1, url=None, hours=8):
    return {
        "response_id": response_id,
        "feed_id": feed,
        "source_url": url or f"https://feed{feed}.example/{response_id}",
        "load_date": day(on),
        "fetched_at": datetime.combine(day(on), datetime.min.time())
        + timedelta(hours=hours),
        "body": body,
    }


def make_user(row_id, users_id=1, on=0, **values):
    user_columns = {f"users_{name}": value for name, value in values.items()}
    return {
        "id": row_id,
        "users_id": users_id,
        "date_insertion": day(on),
        **user_columns,
    }


def make_delivery(record_id, users_id=1, on=0, hours=8, **person):
    return {
        "record_id": record_id,
        "users_id": users_id,
        "load_date": day(on),
        "fetched_at": datetime.combine(day(on), datetime.min.time())
        + timedelta(hours=hours),
        "person": {"password": PASSWORD, **person},
    }


def widened(text):
    """Reproduce the mojibake from legacy loads, which stored each non-ASCII UTF-8 byte as one character."""
    return widened_bytes(text.encode())


def widened_bytes(data):
    return "".join(chr(byte if byte < 0x80 else 0xFF00 + byte) for byte in data)


def make_edge_case_tables():
    """Build small input tables in which nearly every row covers an edge case."""
    rng = random.Random(7)
    reports = _make_edge_case_reports()
    lines = [
        (on, line)
        for on in (0, 1)
        for text in ["stray,1\n", *reports[on:]]
        for line in text.split("\n")
    ]
    return {
        "api_responses": _make_edge_case_responses(),
        "stored_users": _make_edge_case_users(rng),
        "user_records": _make_edge_case_deliveries(rng),
        "flat_files": [
            {"file_id": n, "feed_id": 1, "export_date": day(n % 2), "body": body}
            for n, body in enumerate(_make_edge_case_flat_files())
        ],
        "report_files": [
            {
                "file_id": 50 - n,
                "feed_id": n % 2,
                "report_date": day(n % 5),
                "body": text.replace("\n", newline),
            }
            for n, (text, newline) in enumerate(
                (text, newline) for text in reports for newline in ("\n", "\r\n", "\r")
            )
        ],
        # IDs are interleaved across the two dates and have large gaps.
        "summary_lines": [
            {"id": n * 2**34 + on, "registers": line, "date_insert": day(on)}
            for on in (0, 1)
            for n, line in enumerate(line for line_day, line in lines if line_day == on)
        ],
    }


def _make_edge_case_responses():
    nested = "bottom"
    for level in range(14):
        nested = {"down": nested, "empty": {}} if level % 3 else [nested, [], level]
    irregular_records = [
        record(
            deep=nested,
            grid=[[1, 2], [], [None, True]],
            mixed=[1, {"b": 2}],
            small=1e-3,
        ),
        record(**{"hair.color": "Red", "hair": {"color": 5}}),
        record(
            **{
                "Email": "A",
                "email": "a",
                "año de alta": 1,
                "": {"": 0},
                "`": "'",
                'a\nb,"c': 1,
                "${x}": 2,
            }
        ),
        record(
            hair=None,
            bank="none",
            crypto=[],
            address={"coordinates": None},
            gender={"a": 1},
            phone=["1"],
        ),
        record(
            password=[PASSWORD],
            passwordHint="kept",
            **{"password.changed": "kept", "password.0": "kept"},
        ),
        record(address=None, password={"clear": PASSWORD}),
        record(company={"address": {}}),
        {"ID": 1, "password": PASSWORD},
        *[None, 7, "removed", [], [record()], True, json.dumps(record())],
    ]
    bodies = [
        make_document({}),
        make_document(*irregular_records),
        make_document(None, record()),
        make_document(
            *(
                record(id=n, age=n, height=n, weight=n, gender=n)
                for n in EDGE_CASE_NUMBERS
            )
        ),
        make_document(
            *(
                record(
                    email=t, password=t, gender=t, address={"city": t, "coordinates": 0}
                )
                for t in EDGE_CASE_TEXTS
            )
        ),
        json.dumps(
            {"users": [record(password=None, gender="other")]},
            indent=2,
            ensure_ascii=False,
        ),
        *[
            None,
            "",
            " \n",
            "<html></html>",
            "null",
            "7",
            "{}",
            '{"Users":[1]}',
            '[{"users":[1]}]',
            make_document(),
        ],
        *[
            '{"users":null}',
            '{"users":{"a":1}}',
            '{"users":"[1]"}',
            make_document(record())[:-9],
        ],
        *[
            make_document(record()) + suffix
            for suffix in (" junk", "{}", ",1", "]", "\n")
        ],
    ]
    rows = [
        make_response(2**33 + n, body, on=n % 2 * 2) for n, body in enumerate(bodies)
    ]
    pages = [
        (0, 2, 9),
        (1, 3, 9),
        (1, 1, 10),
        (6, 0, 9),
        (7, 2, 9),
        (12, 1, 3),
        ("4", 1, 99),
        (-1, 3, 9),
        (4, 1, 9.0),
    ]
    for n, (skip, page_size, total) in enumerate(pages):
        rows.append(
            make_response(
                2**34 + n,
                make_document(*[record(id=n)] * page_size, skip=skip, total=total),
                feed=2,
            )
        )
    number_literals = [
        "1.50",
        "2.0",
        "1e2",
        "1e-5",
        "1e999",
        "0.00010",
        "12345678.5",
        "-" + "1234567890" * 4,
        str(2**64),
    ]
    json_records = (
        json.dumps(record(phone="§", email="1" * 40)).replace('"\\u00a7"', n)
        for n in number_literals
    )
    return rows + [
        make_response(2**35 - 1, f'{{"users":[{",".join(json_records)}]}}', feed=5),
        make_response(
            2**35,
            make_document(record(age=5, tags=["a"]), skip=1, total=2),
            on=2,
            feed=2,
            url="again",
            hours=60,
        ),
        make_response(
            2**35 + 1,
            make_document(record(age="5"), skip=1, total=2),
            on=2,
            feed=2,
            url="again",
            hours=9,
        ),
        make_response(
            2**35 + 2,
            make_document(record(), record(), skip=0, total=1),
            feed=3,
            url="tied",
        ),
        make_response(2**35 + 3, None, feed=3, url="tied"),
        make_response(2**35 + 4, make_document({}, skip=0, total=0), on=5, feed=3),
        make_response(2**35 + 5, "", on=2, feed=4),
    ]


def _make_edge_case_users(rng):
    birth_dates = [
        None,
        "",
        "2000-2-29",
        "2001-2-29",
        "2015-03-01",
        "2014-2-28",
        "1899-12-31",
        "1900-1-1",
        "2025-3-1",
    ]
    birth_dates += [" 2000-1-1", "2000-1-1\n", "2000-13-1", "1/2/2000", "２０００-1-1"]
    mojibake = [
        widened("Zoë 東京 🏠"),
        widened(widened("é")),
        widened("é") + "ﾄ",
        "ﾄ " + widened("é"),
    ]
    mojibake += map(
        widened_bytes,
        (b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe0\x80\x80", b"\xc3"),
    )
    measurements = [
        None,
        0.0,
        -0.0,
        float("nan"),
        float("inf"),
        -3.0,
        30.0,
        72.5,
        160.25,
        181.0,
        250.0,
        500.0,
    ]
    rows = [
        make_user(
            n * 2**31 - 5,
            rng.choice([None, 0, 0, 0, -5, 2**40, *range(1, 25)]),
            on=rng.choice([0, 1, 2, 6]),
            age=rng.choice([None, -1, 0, 10, 11, 20, 21, 24, 25, 90, 91, 999]),
            gender=rng.choice(GENDERS),
            address_city=rng.choice([None, "Aville", "aville", *EDGE_CASE_TEXTS[:-1]]),
            address_state=rng.choice([None, "North"]),
            useragent=rng.choice(USER_AGENTS),
            birthdate=rng.choice(birth_dates),
            height=rng.choice(measurements),
            weight=rng.choice(measurements),
            firstname=rng.choice([None, *mojibake]),
            password=f"made-up-hash-{n}",
            email=rng.choice(
                [None, "", " NULL ", "É@x", "é@x", f"p{n // 3}@x", f" P{n // 3}@X "]
            ),
            phone=rng.choice([None, "null", f"{n // 4}", f"p{n // 3}@x"]),
            ssn=rng.choice([None, None, f"000-{n // 2}-é1234"]),
            bank_iban=rng.choice([None, "abcd", "a-b-c-d-e\n", *EDGE_CASE_TEXTS[:-1]]),
        )
        for n in range(160)
    ]
    rows[0]["users_useragent"] = rows[0]["users_bank_cardnumber"] = EDGE_CASE_TEXTS[-1]
    same_day_copies = [
        {**row, "id": row["id"] - 1, "users_password": None} for row in rows[:12]
    ]
    day_1_copies = [
        {**row, "id": row["id"] + 2**50, "date_insertion": day(1)}
        for row in rows[12:22]
    ]
    day_2_copies = [
        {**row, "id": row["id"] + 1, "date_insertion": day(2)} for row in day_1_copies
    ]
    return rows + same_day_copies + day_1_copies + day_2_copies


def _make_edge_case_deliveries(rng):
    passwords = [
        None,
        "",
        PASSWORD,
        PASSWORD,
        " é ",
        "nul\0",
        "x" * 71 + "é",
        "x" * 80 + "\0",
    ]
    rows = [
        {
            **make_delivery(
                2**33 - n,
                rng.choice([None, 0, 0, 99, 100, *range(1, 12)]),
                on=rng.choice([0, 2, 6]),
                hours=rng.choice([8, 9, 200]),
                password=rng.choice(passwords),
                age=rng.choice([None, 10, 11]),
                gender=rng.choice(GENDERS),
                email=rng.choice(EDGE_CASE_TEXTS),
                address=rng.choice(
                    [
                        None,
                        {"city": None},
                        {"city": "Aville", "coordinates": {"lat": "1"}},
                    ]
                ),
                userAgent=rng.choice(USER_AGENTS),
            ),
            "tag_list": rng.choice([None, [], ["a", None, " "]]),
            "device_list": rng.choice(
                [None, [], [None, {"kind": "phone", "ip": None}]]
            ),
        }
        for n in range(50)
    ]
    rows[3]["person"] = rows[20]["person"] = None
    return rows + rows[:7] + rows[:2]


def _make_edge_case_flat_files():
    def to_csv(rows, **dialect):
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(rows)
        return buffer.getvalue()

    number_rows = [
        [n, n, n] for n in EDGE_CASE_NUMBERS if not isinstance(n, (list, dict))
    ]
    return [
        "",
        "\n\r\n",
        "id,age",
        to_csv([["id", "age", "weight"], *number_rows]),
        to_csv(
            [
                ["email", "password", "address.city"],
                *([t, PASSWORD, t] for t in EDGE_CASE_TEXTS),
            ]
        ),
        to_csv(
            [["userAgent", "extra", "id"], *([t, t, 1] for t in EDGE_CASE_TEXTS)],
            lineterminator="\n",
            quoting=csv.QUOTE_ALL,
        ),
        f'\nid,ID,password,id, age\n1,2,{PASSWORD},3,4\n\n1,{PASSWORD},3\n1,2,2,{PASSWORD},3,4\n,,,,\n"","","","",""',
        'gender\n""\n \nmale',
    ]


def _make_edge_case_reports():
    complete = (
        "registers\n3\n\nusers_gender,Total\nfemale,1\nmale,1\nother,0\n\n"
        "AgeRange,users_gender,Total\n00-10,,1\n11-20,a,b,1\n91+,null,1\n\n"
        'city,male,female,other\nA, "B,1,0,0\n,0,1,0\n\nSO,Total\nLinux,003\n\n'
    )
    malformed = "registers\n1,2\n-1\n1234567890123\nSO,Total\n5\nLinux,x\nLinux,1 \ncity,male,female,other\n1,2,3\n4\n"
    malformed += "AgeRange,users_gender,Total\n00-10,4\n registers\nSO,Total\nLinux,٣"
    missing_total = complete[13:]
    wrong_total = complete.replace("3", "7", 1)
    return [
        complete,
        missing_total,
        wrong_total,
        complete,
        malformed,
        "",
        "\n",
        "registers",
        "registers\n0",
        complete[:40],
    ]
