"""Quoting and number parsing helpers for SQL expression strings.

Rules that span around fifty columns or are deeply nested are built as SQL strings:
Spark parses such an expression in one call, whereas the Column API needs one call per node.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import DataType, IntegralType, StringType

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are escaped because Spark substitutes `${...}` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array of string literals. The array may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def identifier(name: str) -> str:
    """Quote a column or field name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_string_array(columns: Mapping[str, DataType]) -> str:
    """Combine string and numeric columns into an array of canonical strings. Adding 0 normalizes -0.0."""
    exprs = (
        name if isinstance(dtype, StringType) else f"string({name} + 0)"
        for name, dtype in columns.items()
    )
    return f"array({', '.join(exprs)})"


def row_digest(columns: Mapping[str, DataType]) -> str:
    """Hash string and numeric columns into a 32-byte digest that matches for equal rows and is cheap to shuffle."""
    return f"unhex(sha2(to_json({to_string_array(columns)}), 256))"


def parse_number(text: str, target_type: DataType) -> str:
    """Parse a decimal string as `target_type`, returning null on invalid input or overflow.

    Leading and trailing spaces are ignored. Integral types truncate toward zero directly on the
    digits, because casting through a double would lose precision for ids beyond 53 bits.
    """
    sql_type = target_type.simpleString()
    if isinstance(target_type, IntegralType):
        integer_part = f"substring_index(trim({text}), '.', 1)"
        # Guard the decimal cast against extreme exponents, which it would expand to all their digits.
        magnitude = f"abs(try_cast({text} AS double))"
        scaled = f"CASE WHEN {magnitude} < 1 THEN 0 WHEN {magnitude} < 1e19 THEN try_cast({text} AS decimal(38, 18)) END"
        value = f"""CASE
            WHEN {text} RLIKE '[eE]' THEN try_cast({scaled} AS {sql_type})
            WHEN {integer_part} IN ('', '+', '-') THEN CAST(0 AS {sql_type})
            ELSE try_cast({integer_part} AS {sql_type}) END"""
    else:
        number = f"try_cast({text} AS {sql_type})"
        value = f"IF(abs({number}) < double('inf'), {number}, NULL)"
    return f"IF({text} RLIKE {literal(_DECIMAL_NUMBER)}, {value}, NULL)"


def exact_sum(value: str) -> str:
    """Sum doubles below 10^10 as decimals with 18 places, so the result is independent of row order."""
    return f"double(sum(CAST({value} AS decimal(28, 18))))"
