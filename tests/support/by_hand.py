"""Row-by-row, pure-Python reference implementations used to verify the Spark jobs."""

import csv
import ctypes
import io
import json
import math
import re
from collections import Counter
from decimal import Decimal

from rollbook.model import DOUBLE, INT, REQUIRED_PATHS, TEXT, USER_FIELDS

MISSING = object()
GENDERS = ("male", "female", "other")
OPERATING_SYSTEMS = (
    "Windows NT",
    "Windows",
    "Macintosh",
    "Linux",
    "Android",
    "iPhone",
    "iPad",
)


def try_parse_json(body):
    try:
        return json.loads(body or "", parse_float=Decimal)
    except ValueError:
        return None


def lookup(value, path):
    for key in path.split("."):
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def extract_user_elements(responses):
    """Yield (response, pos, element) for each element of each response's users array."""
    for response in responses:
        users = lookup(try_parse_json(response["body"]), "users")
        for pos, element in enumerate(users if isinstance(users, list) else []):
            yield response, pos, element


def extract_user_objects(responses):
    return [
        item for item in extract_user_elements(responses) if isinstance(item[2], dict)
    ]


def kind(value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return json_types.get(type(value), "number")


def text(scalar):
    if isinstance(scalar, Decimal):
        return format_double(float(scalar))
    return scalar if isinstance(scalar, str) else json.dumps(scalar)


def format_double(value):
    """Format a double with the fewest digits, using scientific notation for nonzero magnitudes outside [1e-3, 1e7)."""
    if math.isinf(value) or value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value).replace("inf", "Infinity")
    mantissa, exponent = format(Decimal(repr(value)).normalize(), "E").split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def leaves(value, index=str, path=()):
    """Flatten a JSON value into (dotted path, scalar) pairs, one per leaf."""
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in leaves(child, index, (*path, key))
        ]
    if isinstance(value, list):
        return [
            leaf
            for n, child in enumerate(value)
            for leaf in leaves(child, index, (*path, index(n)))
        ]
    return [(".".join(path), value)]


def try_cast_number(value, target_type):
    """Cast a number or numeric string to the target type, returning None if it is invalid or out of range."""
    if isinstance(value, str):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
        ):
            return None
    elif value is MISSING or kind(value) != "number":
        return None
    if not math.isfinite(float(value)):
        return None
    if target_type == DOUBLE:
        return float(value)
    truncated = int(Decimal(value)) if float(value) else 0
    limit = 2**31 if target_type == INT else 2**63
    return truncated if -limit <= truncated < limit else None


def analysis_value(record, field):
    value = lookup(record, field.path)
    if field.type != TEXT:
        return try_cast_number(value, field.type)
    return (
        None
        if value is MISSING or kind(value) in ("null", "object", "array")
        else text(value)
    )


def stored_value(record, field):
    value = lookup(record, field.path)
    if value is MISSING:
        return None
    if field.type != TEXT:
        return (
            int(value)
            if isinstance(value, bool)
            else try_cast_number(value, field.type) or 0
        )
    return "" if kind(value) in ("object", "array") else text(value)


def expected_loaded_users(responses, last_id=0):
    """Return the rows a load should append, with plaintext passwords and their source response_id and pos."""
    sorted_responses = sorted(
        responses, key=lambda response: (response["load_date"], response["response_id"])
    )
    valid_users = [
        item
        for item in extract_user_elements(sorted_responses)
        if all(lookup(item[2], p) is not MISSING for p in REQUIRED_PATHS)
    ]
    return [
        {
            "id": row_id,
            **{field.column: stored_value(record, field) for field in USER_FIELDS},
            "date_insertion": response["load_date"],
            "response_id": response["response_id"],
            "pos": pos,
        }
        for row_id, (response, pos, record) in enumerate(valid_users, last_id + 1)
    ]


def landed(responses):
    sorted_responses = sorted(
        responses,
        key=lambda response: (response["fetched_at"], response["response_id"]),
    )
    return list(
        {
            (response["load_date"], response["source_url"]): response
            for response in sorted_responses
        }.values()
    )


def get_latest_rows(users):
    sorted_users = sorted(users, key=lambda row: (row["date_insertion"], row["id"]))
    return list(
        {
            row["users_id"]: row for row in sorted_users if row["users_id"] is not None
        }.values()
    )


def get_age_band(age):
    if age is None or not 0 <= age <= 90:
        return "91+"
    return "00-10" if age <= 10 else f"{(age - 1) // 10}1-{(age + 9) // 10}0"


def system(agent):
    return next(
        (
            os_name
            for os_name in OPERATING_SYSTEMS
            if os_name.encode().lower() in (agent or "").encode().lower()
        ),
        "Other",
    )


def expected_summary(users):
    """Return (section, line) for each expected line of the summary file."""

    def format_csv_field(value):
        value = "null" if value is None else str(value)
        return (
            '"' + value.replace('"', '""') + '"'
            if re.search('[,"\r\n]', value)
            else value
        )

    def sort_nulls_first(keys):
        return sorted(
            keys, key=lambda key: [(part is not None, part or "") for part in key]
        )

    gender_counts = Counter(row["users_gender"] for row in users)
    age_counts = Counter(
        (get_age_band(row["users_age"]), row["users_gender"]) for row in users
    )
    city_counts = Counter(
        (row["users_address_city"], row["users_gender"]) for row in users
    )
    os_counts = Counter(system(row["users_useragent"]) for row in users)
    city_rows = [
        (city, *(city_counts[city, g] for g in GENDERS))
        for (city,) in sort_nulls_first({key[:1] for key in city_counts})
    ]
    sections = [
        [["registers"], [len(users)]],
        [
            ["users_gender", "Total"],
            *((gender, gender_counts[gender]) for gender in sorted(GENDERS)),
        ],
        [
            ["AgeRange", "users_gender", "Total"],
            *((*key, age_counts[key]) for key in sort_nulls_first(age_counts)),
        ],
        [["city", *GENDERS], *city_rows],
        [
            ["SO", "Total"],
            *sorted(os_counts.items(), key=lambda item: (-item[1], item[0])),
        ],
    ]
    return [
        (n, ",".join(map(format_csv_field, row)))
        for n, rows in enumerate(sections, 1)
        for row in [*rows, []]
    ]


def repaired(value):
    def decode_match(match):
        try:
            return bytes(ord(character) & 0xFF for character in match[0]).decode()
        except UnicodeDecodeError:
            return match[0]

    return (
        re.sub(r"[\uFF80-\uFFFF]+", decode_match, value)
        if isinstance(value, str)
        else value
    )


def masked(value):
    if value is None:
        return None
    alnum_positions = [
        n
        for n, character in enumerate(value)
        if character.isascii() and character.isalnum()
    ]
    masked_positions = set(alnum_positions[:-4] or alnum_positions)
    return "".join(
        "*" if n in masked_positions else character for n, character in enumerate(value)
    )


def csv_rows(content):
    return [row for row in csv.reader(io.StringIO(content, newline="")) if row]


def lines(content):
    return [line.removesuffix("\n") for line in io.StringIO(content, newline=None)]


def verify_password(password, password_hash):
    """Return whether the password matches the hash, using the system's bcrypt and the salt embedded in the hash."""
    crypt = ctypes.CDLL("libcrypt.so.1").crypt
    crypt.restype = ctypes.c_char_p
    return (
        crypt(password.encode()[:72], password_hash.encode()) == password_hash.encode()
    )
