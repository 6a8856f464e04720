"""The user record and the schemas of the tables built from it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A leaf field of a record, mapping its dot-separated source path to a target column."""

    path: str
    column: str
    type: DataType = TEXT


# Leaf field paths of a user record, in the column order of the users table.
_USER_PATHS = """
    id firstName lastName maidenName age gender email phone username password
    birthDate image bloodGroup height weight eyeColor hair.color hair.type ip
    address.address address.city address.state address.stateCode address.postalCode
    address.coordinates.lat address.coordinates.lng address.country
    macAddress university
    bank.cardExpire bank.cardNumber bank.cardType bank.currency bank.iban
    company.department company.name company.title
    company.address.address company.address.city company.address.state
    company.address.stateCode company.address.postalCode
    company.address.coordinates.lat company.address.coordinates.lng company.address.country
    ein ssn userAgent crypto.coin crypto.wallet crypto.network role
""".split()
_NUMERIC_PATHS = {"id": LONG, "age": INT, "height": DOUBLE, "weight": DOUBLE}

USER_FIELDS = tuple(
    Field(
        path, "users_" + path.lower().replace(".", "_"), _NUMERIC_PATHS.get(path, TEXT)
    )
    for path in _USER_PATHS
)
PASSWORD = Field("password", "users_password")
PUBLIC_FIELDS = tuple(field for field in USER_FIELDS if field != PASSWORD)

# Keys that must be present, regardless of value, for a record to be loaded.
REQUIRED_PATHS = (
    "id",
    "age",
    "height",
    "weight",
    "hair",
    "address",
    "address.coordinates",
    "bank",
    "company",
    "company.address",
    "company.address.coordinates",
    "crypto",
)


def get_user_fields(*paths: str) -> list[Field]:
    """Return the user fields for the given paths, in the same order."""
    fields_by_path = {field.path: field for field in USER_FIELDS}
    return [fields_by_path[path] for path in paths]


def get_column_types(fields: Sequence[Field]) -> dict[str, DataType]:
    """Map each field's column name to its data type."""
    return {field.column: field.type for field in fields}


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of `base` if given."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def nested_schema(fields: Sequence[Field]) -> StructType:
    """Build a nested schema from the fields' dot-separated paths."""
    root = StructType()
    for field in fields:
        *parents, leaf = field.path.split(".")
        node = root
        for parent in parents:
            if parent not in node.names:
                node.add(parent, StructType())
            node = node[parent].dataType
        node.add(leaf, field.type)
    return root


RESPONSES_SCHEMA = schema(
    response_id=LONG,
    feed_id=LONG,
    source_url=TEXT,
    load_date=DATE,
    fetched_at=TIME,
    body=TEXT,
)
USERS_SCHEMA = schema(id=LONG, **get_column_types(USER_FIELDS), date_insertion=DATE)
DELIVERIES_SCHEMA = schema(
    record_id=LONG,
    users_id=LONG,
    load_date=DATE,
    fetched_at=TIME,
    person=nested_schema([field for field in USER_FIELDS if field.path != "id"]),
    tag_list=ArrayType(TEXT),
    device_list=ArrayType(schema(kind=TEXT, ip=TEXT)),
)
FLAT_FILES_SCHEMA = schema(file_id=LONG, feed_id=LONG, export_date=DATE, body=TEXT)
REPORT_FILES_SCHEMA = schema(file_id=LONG, feed_id=LONG, report_date=DATE, body=TEXT)
ARCHIVE_SCHEMA = schema(id=LONG, registers=TEXT, date_insert=DATE)
