"""Text splitting, normalization, masking and encoding repair."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-extending a non-ASCII byte to a 16-bit character gives U+FF00 plus the byte value.
_WIDENED_BYTE_RANGE = r"\uFF80-\uFFFF"


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR. Empty text produces an empty array."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster `lower` when the text is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters only."""
    return lower_ascii(F.trim(text))


def mask(text: Column, num_visible: int = 4) -> Column:
    """Mask ASCII alphanumerics with `*`, except the last `num_visible`. Mask all if there are that many or fewer."""
    alnum_chars = string.ascii_letters + string.digits
    next_alnum = "[^A-Za-z0-9]*+[A-Za-z0-9]"
    suffix_len = F.length(
        F.regexp_extract(
            F.reverse(text), rf"\A(?:{next_alnum}){{{num_visible}}}(?={next_alnum})", 0
        )
    )
    prefix = F.left(text, F.length(text) - suffix_len)
    return F.concat(
        F.translate(prefix, alnum_chars, "*" * len(alnum_chars)),
        F.right(text, suffix_len),
    )


def redact_json_key(text: Column, key: str) -> Column:
    """Redact the values of a key in a JSON string, even if it is truncated or malformed.

    A regex cannot find the end of an object, an array or a value in double-encoded JSON, so in
    those cases the rest of the string is redacted too.
    """
    value_pattern = r'"(?:[^"\\]++|\\.?)*+"?|[{\[].*|[^\s,}\]]++'
    plain = rf'("\Q{key}\E"\s*+:\s*+)(?:{value_pattern})'
    double_encoded = rf'("\Q{key}\E\\++").*'
    return F.regexp_replace(text, f"(?s){plain}|{double_encoded}", '$1$2"[redacted]"')


def has_widened_bytes(text: Column) -> Column:
    """Check whether the text may contain sign-extended bytes. ASCII-only text skips the regex."""
    return (F.octet_length(text) > F.length(text)) & F.rlike(
        text, F.lit(f"[{_WIDENED_BYTE_RANGE}]")
    )


def repair_widened_bytes(text: Column) -> Column:
    """Decode each run of sign-extended bytes if the entire run is valid UTF-8.

    Other runs are left unchanged, since the same code points also encode half-width Japanese and Korean.
    """

    def decode(run: Column) -> Column:
        low_bytes = F.unhex(
            F.regexp_replace(F.hex(F.encode(run, "UTF-16BE")), "..(..)", "$1")
        )
        return F.coalesce(
            F.when(
                has_widened_bytes(run), F.try_validate_utf8(low_bytes.cast("string"))
            ),
            run,
        )

    runs = F.regexp_extract_all(
        text, F.lit(f"[{_WIDENED_BYTE_RANGE}]++|[^{_WIDENED_BYTE_RANGE}]++"), 0
    )
    return F.when(
        has_widened_bytes(text), F.array_join(F.transform(runs, decode), "")
    ).otherwise(text)
