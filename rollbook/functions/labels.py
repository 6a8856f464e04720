"""Assign labels by numeric range or by an ordered list of search terms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_label(
    value: Column, bands: Sequence[tuple[int, int, str]], fallback: str
) -> Column:
    """Return the label of the first inclusive (low, high, label) band containing the value, or `fallback`."""
    return F.coalesce(
        *(F.when(value.between(low, high), label) for low, high, label in bands),
        F.lit(fallback)
    )


def contains_term(text: Column, term: str) -> Column:
    """Check whether the text contains the term, ignoring case for ASCII letters only."""
    return F.rlike(text, F.lit(r"(?i)\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"))


def first_matching_term(text: Column, terms: Sequence[str], fallback: str) -> Column:
    """Return the first entry in `terms` that occurs anywhere in the text, or `fallback`."""
    return F.coalesce(
        *(F.when(contains_term(text, term), term) for term in terms), F.lit(fallback)
    )


def all_matching_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return all terms found in the text, in the order of `terms`."""
    return F.array_compact(
        F.array(*(F.when(contains_term(text, term), term) for term in terms))
    )
