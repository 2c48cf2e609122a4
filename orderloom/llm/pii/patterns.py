"""PII patterns: high-confidence rules and looser patterns for candidate generation.

Patterns use possessive quantifiers and only start matching at the beginning of a character run,
which prevents catastrophic backtracking and stack overflows.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

from orderloom.plans.expressions import evaluate_once

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Every rule or candidate match contains this pattern, so texts without it are scanned only once.
PREFILTER_PATTERN = r"[0-9@:]|[\[(](?i:at)[\])]"

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_MAILBOX = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOTTED_QUAD = r"(?:[0-9]{1,3}+\.){3}[0-9]{1,3}+(?!\.?[0-9])"
# An additional phone number digit group. The lookahead avoids consuming a following IP address.
_DIGIT_GROUP = rf"(?:(?! {_DOTTED_QUAD})[ ./-][0-9]{{2,8}}(?![0-9]))"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check that an IBAN is 1 mod 97, with its first four characters moved last and A-Z as 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _is_card(value: Column) -> Column:
    return evaluate_once(
        extract_digits(value),
        lambda digits: length(digits).between(16, 19) & passes_luhn(digits),
    )


# High-confidence rules: PII kind -> (regex, validator that each match must pass).
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_ipv4),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
}

# Candidate (kind, regex) pairs. Matches may overlap and include many false positives.
CANDIDATE_PATTERNS = (
    ("email", rf"{_MAILBOX}(?:@|{_AT}){_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})*+"),
    ("ip", r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])"),
    ("ip", r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"),
    (
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])",
    ),
    (
        "phone",
        rf"\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9]{{1,12}}+{_DIGIT_GROUP}?",
    ),
    (
        "phone",
        rf"(?:\([0-9]{{2,5}}\) ?|[0-9](?<![0-9]{{2}}))[0-9]{{1,11}}+{_DIGIT_GROUP}{{0,4}}"
        r"(?![0-9])(?<=[0-9 ()./-]{7})",
    ),
    ("ssn", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    (
        "iban",
        r"[A-Z]{2}(?<!\w..)[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    ),
)

# Context keywords, in four languages, that indicate a PII kind or a non-PII number.
PII_CUES = {
    "email": ("mail", "e-mail", "contact", "write to", "courriel", "correo", "kontakt"),
    "ip": ("ip", "address", "host", "client", "login from", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NON_PII_CUES = (
    *(
        "version",
        "release",
        "build",
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "item",
    ),
    *(
        "part",
        "ref",
        "total",
        "timestamp",
        "section",
        "bestellung",
        "commande",
        "pedido",
    ),
)
