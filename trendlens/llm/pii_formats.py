"""Regex patterns, checksum validation and context keywords for PII detection.

Every pattern is possessive or bounded and cannot restart inside a character run it failed to
match, so matching takes linear time without growing the stack. No pattern spans a line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "birthdate")

# Matches that pass ``is_valid`` are always treated as PII.
BASE_PATTERNS = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Matches may overlap and are only candidates for the model to score.
LOOSE_PATTERNS = (
    (
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at | @ )"
        r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++(?!@)",
    ),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ("card", r"(?<!\d)\d{13,19}(?!\d)"),
    ("card", r"(?<![\d-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)"),
    (
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
    ),
    ("phone", r"(?<!\d)0\d(?:[ .-]\d\d){4}(?!\d)"),
    ("ssn", r"(?<![\w-])\d{3}([ -]?)\d\d\1\d{4}(?![\w-])"),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    ("secret", r"(?<![\w+/-])(?=AKIA|[A-Za-z_+/-]*+\d)[\w+/-]{16,}+"),
    ("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{5,200}[^\s"'=:,;.](?![^\s"',;.])"""),
    ("birthdate", r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})(?!\d)"),
)

# Only lines containing one of these characters or strings are searched.
_TRIGGER_CHARACTERS = r"[0-9@=:\[(]"
_TRIGGER_STRINGS = ("AKIA", " dot ")

# Keywords that indicate each PII kind, followed by keywords that indicate a non-PII value.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "api_key",
        "apikey",
        "bearer",
    ),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "sku",
    "tracking",
    "commit",
    "checksum",
    "sha256",
    "timestamp",
    "total",
    "part",
    "ticket",
)


def may_contain_pii(text: Column) -> Column:
    """Check for trigger characters or strings, as a cheap prefilter before pattern matching."""
    has_trigger = text.rlike(_TRIGGER_CHARACTERS)
    for trigger in _TRIGGER_STRINGS:
        has_trigger |= text.contains(trigger)
    return has_trigger


def is_valid(kind: Column, value: Column) -> Column:
    """Validate a value's length, range or checksum by kind; kinds without a rule always pass."""
    digit_count = length(extract_digits(value))
    valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", coalesce(valid_octets, value.rlike("::|(:.*){7}")))
        .when(
            kind == "card",
            when(digit_count.between(14, 19), luhn_remainder(value) == 0),
        )
        .when(kind == "phone", digit_count.between(10, 15))
        .when(kind == "iban", iban_remainder(value) == 1)
        .otherwise(True)
        .eqNullSafe(True)
    )


def extract_digits(value: Column) -> Column:
    """Keep only the ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the digits modulo 10, which is 0 for a valid card number."""

    def weight_digit(char: Column, index: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    weighted = transform(split(reverse(extract_digits(value)), ""), weight_digit)
    return aggregate(weighted, lit(0), lambda acc, x: acc + x) % 10


def iban_remainder(value: Column) -> Column:
    """Return the ISO 7064 remainder modulo 97, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).try_cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)
