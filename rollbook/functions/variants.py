"""SQL expression builders for JSON stored as variants. Arguments and results are SQL strings.

Unlike a declared JSON schema, a variant distinguishes a missing key (SQL null) from a JSON null
and preserves each value's type. When converted to strings, integers keep their digits and other
numbers are formatted as the nearest double: 1.50 as 1.5, 1e2 as 100.0 and 0.00001 as 1.0E-5.
"""

from collections.abc import Sequence

from pyspark.sql.types import DataType

from rollbook.functions.sql import (
    identifier,
    literal,
    parse_number,
    string_array_literal,
)

# Number of nesting levels that `leaves` unrolls. Deeper values are rare and use a slower loop.
_UNROLLED_LEVELS = 5
# Spark's variant functions are recursive and crash the executor at around 800 nesting levels.
# Values deeper than this limit are encoded as a JSON string inside a single-key marker object.
_MAX_PARSE_DEPTH = 300
DEEP_VALUE_MARKER = "(nested too deeply)"
# Matches the schemas of containers and numbers with a decimal point. Integers are DECIMAL only at 19+ digits.
_CONTAINER_OR_FRACTION = r"\A(OBJECT|ARRAY|DECIMAL\((?!(19|[23][0-9]),0))"
_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NO_LIMIT = 2**31 - 1


def parse_json_array(text: str) -> str:
    """Parse a JSON array into an array of variants, or return null if it is invalid.

    Supports strings and numbers of any length and values of any depth; see `DEEP_VALUE_MARKER`.
    """
    syntax_check = _from_json(
        """concat('{"_":', refused, ',"valid":true}')""", "valid boolean", _NO_LIMIT
    )
    depth_limited = _from_json(
        _encode_deep_values("refused"), "array<variant>", _MAX_PARSE_DEPTH + 1
    )
    fallback = f"transform(array({text}), refused -> IF({syntax_check}.valid, {depth_limited}, NULL))[0]"
    return (
        f"coalesce({_from_json(text, 'array<variant>', _MAX_PARSE_DEPTH)}, {fallback})"
    )


def _from_json(text: str, schema: str, max_depth: int) -> str:
    strict_options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
    limit_options = f"'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{max_depth}'"
    return f"from_json({text}, '{schema}', map({strict_options}, {limit_options}))"


def _encode_deep_values(text: str) -> str:
    """Wrap values deeper than `_MAX_PARSE_DEPTH` in marker objects by counting brackets. Requires valid JSON."""
    up_to_bracket = literal(rf'(?:"{_JSON_STRING_BODY}"|[^"\[\]{{}}]++)*+[\[\]{{}}]')
    runs = f"regexp_extract_all({text}, {up_to_bracket}, 0)"
    segment = f"substr({text}, cut + 1, coalesce(get(seen.cuts, n + 1), seen.at) - cut)"
    return f"""aggregate(
        transform({runs}, run -> struct(length(run) AS size, int(right(run, 1) IN ('[', '{{')) AS opens)),
        struct(0 AS at, 0 AS depth, array(0) AS cuts),
        (seen, run) -> struct(
            seen.at + run.size AS at,
            seen.depth + 2 * run.opens - 1 AS depth,
            IF(seen.depth + run.opens - 1 = {_MAX_PARSE_DEPTH},
                concat(seen.cuts, array(seen.at + run.size - run.opens)), seen.cuts) AS cuts),
        seen -> array_join(
            transform(seen.cuts, (cut, n) -> IF(n % 2 = 0, {segment}, to_json(map('{DEEP_VALUE_MARKER}', {segment})))), ''))"""


def restore_deep_values(text: str) -> str:
    """Replace marker objects in a variant's JSON string with their original values, keeping it on one line."""
    marker_prefix = f'{{"{DEEP_VALUE_MARKER}":"'
    segment_pattern = literal(
        rf'(?s)\Q{marker_prefix}\E[\[{{]{_JSON_STRING_BODY}"}}|.[^{{]*+'
    )
    decoded = f"translate({_from_json('piece', 'map<string, string>', 1)}['{DEEP_VALUE_MARKER}'], '\\r\\n', '  ')"
    restored = f"IF(startswith(piece, {literal(marker_prefix)}), coalesce({decoded}, piece), piece)"
    segments = f"transform(regexp_extract_all({text}, {segment_pattern}, 0), piece -> {restored})"
    return f"IF(contains({text}, {literal(marker_prefix)}), array_join({segments}, ''), {text})"


def quote_long_integers(text: str) -> str:
    """Quote JSON integers longer than 38 digits, which a variant would otherwise round."""
    return _quote_numbers(text, "-?[1-9][0-9]{38,}+(?![.eE])", "[0-9]{39}", "")


def mark_extreme_numbers(text: str, prefix: str) -> str:
    """Convert JSON numbers that could be rounded or overflow in a variant to strings starting with `prefix`."""
    pattern = r"(?=[-.0-9]{39}|[-.0-9]++[eE][-+]?[0-9]{3})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
    return _quote_numbers(
        text, pattern, r"[0-9](?:[.0-9]{38}|[eE][-+]?[0-9]{3,}+\s*+[,\]}])", prefix
    )


def _quote_numbers(text: str, pattern: str, prefilter: str, prefix: str) -> str:
    """Quote matching numbers. Text that fails `prefilter` skips the slower regex, which has to scan past strings."""
    up_to_number = rf'\G((?:"{_JSON_STRING_BODY}"|[^"0-9-]++|(?!{pattern})[-+.eE0-9]++)*+)({pattern})(?!\s*+:)'
    quoted = f"""regexp_replace({text}, {literal(up_to_number)}, '$1"{prefix}$2"')"""
    return f"IF({text} RLIKE {literal(prefilter)}, {quoted}, {text})"


def at(value: str, path: str) -> str:
    """Return the variant at a dotted path, or null if any key in the path is missing."""
    return f"try_variant_get({value}, {literal('$.' + path)}, 'variant')"


def extract_keys(value: str, path: str, keys: Sequence[str]) -> str:
    """Like `at`, but extract several keys in one pass from the object at `path` (empty for the root).

    Returns a struct of variants named `_0`, `_1` and so on, because keys differing only in case are ambiguous in SQL.
    """
    named_fields = ", ".join(f"{identifier(key)}: variant" for key in keys)
    positional_fields = ", ".join(f"_{index}: variant" for index in range(len(keys)))
    extracted = f"try_variant_get({value}, {literal('$.' + path if path else '$')}, {literal(f'struct<{named_fields}>')})"
    return f"CAST({extracted} AS struct<{positional_fields}>)"


def has_paths(value: str, paths: Sequence[str]) -> str:
    """Check whether every path is present. A JSON null counts as present."""
    leaf_paths = [
        path
        for path in paths
        if not any(other.startswith(path + ".") for other in paths)
    ]
    return (
        "("
        + " AND ".join(
            ["true", *(f"{at(value, path)} IS NOT NULL" for path in leaf_paths)]
        )
        + ")"
    )


def missing_paths(value: str, paths: Sequence[str]) -> str:
    """Return the missing paths in input order."""
    checks = ", ".join(
        f"IF({at(value, path)} IS NULL, {literal(path)}, NULL)" for path in paths
    )
    return f"IF({has_paths(value, paths)}, {string_array_literal([])}, array_compact(array({checks})))"


def is_object(value: str) -> str:
    """Check whether the value is a JSON object. Only objects cast to a struct, and this cast copies no data."""
    return f"(try_cast({value} AS struct<_: int>) IS NOT NULL)"


def kind(value: str) -> str:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return f"""CASE substring(schema_of_variant({value}), 1, 4)
        WHEN 'STRI' THEN 'string' WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array'
        WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        ELSE IF({value} IS NULL, NULL, 'number') END"""


def scalar_text(value: str) -> str:
    """Convert a scalar, assumed to be present, to a string. A JSON null becomes 'null'."""
    return f"coalesce({text(value, stand_ins=False)}, 'null')"


def text(value: str, stand_ins: bool) -> str:
    """Convert a leaf value to a string.

    JSON nulls and containers become null, or the placeholders 'null' and '' if `stand_ins` is set.
    """
    as_string = f"variant_get({value}, '$', 'string')"
    as_double = f"string(try_variant_get({value}, '$', 'double'))"
    default = as_string
    if stand_ins:
        as_double = f"coalesce({as_double}, '')"
        default = f"IF({value} IS NULL, NULL, coalesce({default}, 'null'))"
    # Most leaves are strings, so check for them first to skip the regex.
    return f"""CASE
        WHEN schema_of_variant({value}) = 'STRING' THEN {as_string}
        WHEN schema_of_variant({value}) RLIKE {literal(_CONTAINER_OR_FRACTION)} THEN {as_double}
        ELSE {default} END"""


def as_number(value: str, target_type: DataType, booleans: bool = False) -> str:
    """Parse a JSON number or numeric string; return null otherwise. With `booleans`, map true to 1 and false to 0."""
    parsed = parse_number(f"variant_get({value}, '$', 'string')", target_type)
    if not booleans:
        return parsed
    boolean_cast = (
        f"CAST(variant_get({value}, '$', 'boolean') AS {target_type.simpleString()})"
    )
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', {boolean_cast}, {parsed})"


def as_integer(value: str) -> str:
    """Return a JSON integer as a bigint, or null for anything else, including "7" and 7.0."""
    return f"IF(schema_of_variant({value}) = 'BIGINT', variant_get({value}, '$', 'bigint'), NULL)"


def leaves(value: str, index_as: str | None = None, without: Sequence[str] = ()) -> str:
    """Flatten an object into an array of (path, value) for all scalars and JSON nulls at any depth.

    Paths join keys and zero-based array indexes with dots; `index_as` replaces every index with a
    fixed string. Empty containers and the top-level keys in `without` are omitted.
    Returns null if the value is not an object.
    """
    index = "string(i)" if index_as is None else literal(index_as)
    entries = _object_entries(value)
    if without:
        entries = f"filter({entries}, member -> NOT array_contains({string_array_literal(without)}, member.key))"
    return _flatten_unrolled(entries, None, index, _UNROLLED_LEVELS)


def _object_entries(value: str) -> str:
    return f"map_entries(try_cast({value} AS map<string, variant>))"


def _child_entries(value: str, index: str) -> str:
    """Return the (key, value) entries of an object or array, or null for a scalar."""
    elements = f"try_cast({value} AS array<variant>)"
    return f"coalesce({_object_entries(value)}, transform({elements}, (e, i) -> struct({index} AS key, e AS value)))"


def _flatten_unrolled(
    children: str, parent_path: str | None, index: str, levels: int
) -> str:
    child = f"child{levels}"
    path = (
        f"{child}.key"
        if parent_path is None
        else f"concat({parent_path}, '.', {child}.key)"
    )
    current_node = f"array(struct({path} AS path, {child}.value AS value))"
    if levels > 1:
        nested_leaves = _flatten_unrolled(
            _child_entries(f"{child}.value", index), path, index, levels - 1
        )
    else:
        nested_leaves = _flatten_iteratively(current_node, f"{child}.value", index)
    return f"flatten(transform({children}, {child} -> coalesce({nested_leaves}, {current_node})))"


def _flatten_iteratively(initial_nodes: str, value: str, index: str) -> str:
    """Flatten breadth-first, expanding or decoding one level per step. The opening bracket count bounds the depth."""
    bracket_pattern = literal(r"[{\[]")
    max_steps = f"2 * regexp_count(to_json({value}), {bracket_pattern})"
    children = _child_entries("node.value", index)
    decoded = parse_json_array("concat('[', string(c.value), ']')")
    expanded = f"""transform({children}, c -> IF(c.key = '{DEEP_VALUE_MARKER}',
        struct(node.path, coalesce(get({decoded}, 0), c.value) AS value),
        struct(concat(node.path, '.', c.key) AS path, c.value AS value)))"""
    return f"""aggregate(
        sequence(0, {max_steps}),
        struct({initial_nodes} AS open, slice({initial_nodes}, 1, 0) AS done),
        (walk, step) -> IF(size(walk.open) = 0, walk, struct(
            flatten(transform(walk.open, node -> coalesce({expanded}, array()))) AS open,
            concat(walk.done, filter(walk.open, node -> {children} IS NULL)) AS done)),
        walk -> walk.done)"""
