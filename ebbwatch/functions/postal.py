"""Normalisation and validation of manually entered postal codes on invoices."""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from ebbwatch.functions.text import WHITE_SPACE, trim_whitespace

_OPTIONAL_SPACE = f"[{WHITE_SPACE}]?"

# Countries with format validation: (ISO code, aliases used on invoices, postal code regex).
COUNTRY_POSTAL_FORMATS = (
    ("US", ("US", "USA", "UNITED STATES"), r"\d{5}"),
    ("CA", ("CA", "CAN", "CANADA"), rf"[A-Z]\d[A-Z]{_OPTIONAL_SPACE}\d[A-Z]\d"),
    ("MX", ("MEX", "MEXICO"), r"\d{5}"),
    ("CN", ("CHN", "CHINA"), r"\d{6}"),
    ("TW", ("TWN", "TAIWAN"), r"\d{3,6}"),
    ("IN", ("IND", "INDIA"), r"\d{6}"),
    ("TH", ("THA", "THAILAND"), r"\d{5}"),
    ("VN", ("VNM", "VIETNAM"), r"\d{5,6}"),
    ("RO", ("ROU", "ROMANIA"), r"\d{6}"),
    ("AU", ("AUS", "AUSTRALIA"), r"\d{4}"),
    ("BR", ("BRA", "BRAZIL"), r"\d{5}-?\d{3}"),
    ("DE", ("DEU", "GER", "GERMANY"), r"\d{5}"),
    (
        "GB",
        ("GBR", "UK", "UNITED KINGDOM"),
        rf"[A-Z]{{1,2}}\d[A-Z\d]?{_OPTIONAL_SPACE}\d[A-Z]{{2}}",
    ),
    ("FR", ("FRA", "FRANCE"), r"\d{5}"),
)

# Patterns that are invalid in every country. The named ones are reported by `postal_reason`.
NAMED_INVALID_PATTERNS = {
    "all zeros": r"0+",
    "too short": r"\d{1,2}",
    "pure alpha": r"[A-Z]+",
    "warehouse code": r"\d{2}WH",
    "phone-like": r"\d{3}-\d{3}-\d{2,}",
}
OTHER_INVALID_PATTERNS = (r"[.-]", r"\+.*", r"\d+\+", r".*[/(*^].*")

PASS = "PASS"
RULE_BLANK = "RULE_NULL_BLANK_ZIP"
RULE_STRUCTURAL = "RULE_STRUCTURAL_PATTERN"
RULE_FOUR_DIGITS = "RULE_4DIGIT_US_SUSPICIOUS"


def normalize_postal(code: Column) -> Column:
    """Trim and upper-case a code, strip a trailing `.0` or ZIP+4 suffix, and add the space to Canadian codes."""
    normalized = regexp_replace(
        upper(trim_whitespace(code)),
        _full_match_pattern(r"(\d+)\.0", r"(\d{5})-\d{4}"),
        "$1$2",
    )
    normalized = regexp_replace(
        normalized, _full_match_pattern(r"([A-Z]\d[A-Z])(\d[A-Z]\d)"), "$1 $2"
    )
    # Fast path: most codes contain only digits and need no normalisation.
    return when(btrim(code, lit(digits)) == "", code).otherwise(normalized)


def country_iso(country: Column | str) -> Column:
    """Map a country name or alias to its ISO code, or null if it is not recognised."""
    map_entries = ", ".join(
        f"'{alias}', '{iso}'"
        for iso, aliases, _ in COUNTRY_POSTAL_FORMATS
        for alias in aliases
    )
    return try_element_at(expr(f"map({map_entries})"), upper(trim_whitespace(country)))


def postal_rule(code: Column, iso: Column) -> Column:
    """Return the first rule that a normalised code violates, or PASS. Unknown countries skip the format check."""
    # All zeros is the only invalid pattern that can match a country format, so one regex accepts most valid codes.
    valid_pattern = _full_match_pattern(
        *(
            rf"{country}(?!0+\z){pattern}"
            for country, _, pattern in COUNTRY_POSTAL_FORMATS
        )
    )
    return (
        when(concat(iso, code).rlike(valid_pattern), PASS)
        .when(code.isNull() | (code == ""), RULE_BLANK)
        .when(
            code.rlike(
                _full_match_pattern(
                    *NAMED_INVALID_PATTERNS.values(), *OTHER_INVALID_PATTERNS
                )
            ),
            RULE_STRUCTURAL,
        )
        .when(iso.isNull(), PASS)
        .when(
            (iso == "US") & code.rlike(_full_match_pattern(r"\d{4}")), RULE_FOUR_DIGITS
        )
        .otherwise(concat(lit("FORMAT_"), iso))
    )


def postal_status(rule: Column) -> Column:
    """Return VALID if the code passed every rule, otherwise ANOMALY."""
    return when(rule == PASS, "VALID").otherwise("ANOMALY")


def postal_reason(code: Column, rule: Column) -> Column:
    """Describe the violated rule for the person correcting the address. Returns null for a valid code."""
    detail = coalesce(
        *(
            when(code.rlike(_full_match_pattern(pattern)), f"({name})")
            for name, pattern in NAMED_INVALID_PATTERNS.items()
        )
    )
    return (
        when(rule == RULE_BLANK, "Missing ZIP/postal code")
        .when(
            rule == RULE_STRUCTURAL,
            concat_ws(" ", lit("Invalid character pattern"), detail),
        )
        .when(rule == RULE_FOUR_DIGITS, "Suspicious four-digit US ZIP")
        .when(rule != PASS, "Invalid format for supplied country")
    )


def _full_match_pattern(*patterns: str) -> str:
    """Build an anchored regex that matches the entire string against any of the patterns."""
    return rf"(?s)\A(?:{'|'.join(patterns)})\z"
