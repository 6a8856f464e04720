"""Grouping categories for the demographic reports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportRules:
    """Gender, age band and operating system categories. The defaults produce the standard reports."""

    # Accepted gender values. Any other spelling is excluded from the gender and city reports.
    genders: tuple[str, ...] = ("male", "female", "other")

    # (min age, max age, label) for each band. Null and negative ages also get the fallback label.
    age_bands: tuple[tuple[int, int, str], ...] = (
        (0, 10, "00-10"),
        (11, 20, "11-20"),
        (21, 30, "21-30"),
        (31, 40, "31-40"),
        (41, 50, "41-50"),
        (51, 60, "51-60"),
        (61, 70, "61-70"),
        (71, 80, "71-80"),
        (81, 90, "81-90"),
    )
    age_fallback: str = "91+"

    # User agent substrings in priority order, so "Linux; Android" is classified as Linux.
    systems: tuple[str, ...] = (
        "Windows NT",
        "Windows",
        "Macintosh",
        "Linux",
        "Android",
        "iPhone",
        "iPad",
    )
    system_fallback: str = "Other"


STANDARD_RULES = ReportRules()
