"""Parse JSON documents into records, with a rejection reason for any unusable input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.functions.sql import identifier, literal
from rollbook.model import TEXT, Field


def parse_documents(
    documents: DataFrame,
    array_key: str = "users",
    values: Sequence[str] = (),
    for_text: bool = False,
) -> DataFrame:
    """Parse the JSON in `body`, adding `records` (the top-level array at `array_key`) and `status`.

    The status is 'ok', 'empty_array', 'not_array', 'missing_array' or 'malformed'; `records` is null
    for the last three. A duplicate key within an object makes a document malformed. Each
    top-level key in `values` also becomes a variant column. Jobs that convert leaf values to text pass
    `for_text`, which reads integers that are too long for a decimal as strings to preserve their digits.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body in an array
    # with its own hash as a sentinel, which is the second element only if the body was exactly one value.
    text = variants.quote_long_integers("body") if for_text else "body"
    wrapped_expr = variants.parse_json_array(
        f"concat('[', {text}, ',', xxhash64(body), ']')"
    )
    document_expr = (
        "IF(try_cast(get(_sealed, 1) AS bigint) = xxhash64(body), _sealed[0], NULL)"
    )

    def get_top_level(key: str, data_type: str = "variant") -> str:
        return f"try_variant_get(_whole, {literal('$.' + key)}, '{data_type}')"

    status = f"""CASE
        WHEN size(records) > 0 THEN 'ok'
        WHEN records IS NOT NULL THEN 'empty_array'
        WHEN {get_top_level(array_key)} IS NOT NULL THEN 'not_array'
        WHEN _whole IS NOT NULL THEN 'missing_array'
        ELSE 'malformed' END"""
    return (
        compute_once(documents, "_sealed", wrapped_expr)
        .selectExpr("*", f"{document_expr} AS _whole")
        .transform(compute_once, "records", get_top_level(array_key, "array<variant>"))
        .selectExpr(
            "*",
            f"{status} AS status",
            *(f"{get_top_level(key)} AS {identifier(key)}" for key in values),
        )
        .drop("_sealed", "_whole")
    )


def compute_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator, so that Spark does not inline it into downstream filters."""
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def explode_records(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `records` into one row per element, with `keep_cols`, the zero-based `pos` and the `record`."""
    return parsed.select(*keep_cols, F.posexplode("records").alias("pos", "record"))


def explode_objects(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Like `explode_records`, but drop elements that are not JSON objects."""
    return explode_records(parsed, *keep_cols).filter(variants.is_object("record"))


def explode_or_reject(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Like `explode_records`, but emit one row per non-'ok' document, with its `body` and its status as `reason`."""
    return parsed.selectExpr(
        *keep_cols,
        "nullif(status, 'ok') AS reason",
        "IF(status = 'ok', NULL, body) AS body",
        "IF(status = 'ok', records, NULL) AS records",
    ).selectExpr(
        *keep_cols, "reason", "body", "posexplode_outer(records) AS (pos, record)"
    )


def project_fields(
    records: DataFrame, fields: Sequence[Field], stand_ins: bool = False
) -> DataFrame:
    """Replace the variant `record` with one typed column per field. Invalid values never raise an error.

    Missing fields become null. So do values that do not fit the column type, unless `stand_ins` enables
    the users table's fallback values: 'null' for a JSON null, '' for an object or array, 1 for true
    and 0 for any other non-numeric value.
    """

    def cast_field(field: Field) -> str:
        leaf = identifier(field.column)
        if field.type == TEXT:
            return variants.text(leaf, stand_ins)
        number = variants.as_number(leaf, field.type, booleans=stand_ins)
        return (
            f"IF({leaf} IS NULL, NULL, coalesce({number}, 0))" if stand_ins else number
        )

    keep_cols = [identifier(name) for name in records.columns if name != "record"]
    leaves = _extract_leaves(records, fields, keep_cols)
    return leaves.selectExpr(
        *keep_cols,
        *(f"{cast_field(field)} AS {identifier(field.column)}" for field in fields),
    )


def _extract_leaves(
    records: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Extract one variant column per field, reading each parent object once instead of searching it per field."""
    keys_by_parent, leaf_exprs = {}, []
    for field in fields:
        parent, _, key = field.path.rpartition(".")
        keys = keys_by_parent.setdefault(parent, [])
        if key not in keys:
            keys.append(key)
        leaf_exprs.append(
            f"_object{list(keys_by_parent).index(parent)}._{keys.index(key)} AS {identifier(field.column)}"
        )
    object_exprs = (
        f"{variants.extract_keys('record', *parent_and_keys)} AS _object{n}"
        for n, parent_and_keys in enumerate(keys_by_parent.items())
    )
    return records.selectExpr(*keep_cols, *object_exprs).selectExpr(
        *keep_cols, *leaf_exprs
    )
