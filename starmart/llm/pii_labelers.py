"""PII candidate span detection and weak-supervision labeling functions."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
FOR, ABSTAIN, AGAINST = 1, 0, -1
CONTEXT_CHARS = 40

# Gazetteers: common top-level domains, card issuer prefixes, and country or trunk dialling codes.
TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov info biz io co me eu us uk de fr es it nl ch at ca au br in jp cn".split()
)
ISSUER_PREFIXES = (
    "22",
    "27",
    "30",
    "34",
    "35",
    "36",
    "37",
    "38",
    "4",
    "5",
    "60",
    "62",
    "65",
)
DIALLING_PREFIXES = (
    "0",
    "+1",
    "+7",
    "+31",
    "+33",
    "+34",
    "+39",
    "+41",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)

# Context keywords in four languages: positive cues indicate PII, negative cues non-PII numbers.
POSITIVE_CUES = {
    "email": re.compile(
        r"\b(e?mail(to)?|contact|write to|reach|courriel|correo|kontakt)\b"
    ),
    "ip": re.compile(
        r"\b(ip(v[46])?|host|server|client|login|logged|gateway|servidor|serveur)\b"
    ),
    "card": re.compile(
        r"\b(card|visa|mastercard|amex|credit|debit|\w*karte|carte|tarjeta)\b"
    ),
    "phone": re.compile(r"\b(\w*phone|tel|call|mobile|cell|fax|telefon|teléfono)\b"),
}
NEGATIVE_CUES = re.compile(
    r"\b(version|release|build|section|isbn|issn|sku|serial|order|invoice|tracking|ticket|token"
    r"|hash|price|total|bestellung|rechnung|commande|facture|pedido|factura)\b"
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_AT = r"(?:[\[({]at[\])}] ?| at )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_OBFUSCATED_DOMAIN = re.compile(
    rf"(?:[\[({{]at[\])}}] ?[a-z0-9-]++(?:(?:{_DOT}|\.)[a-z0-9-]++)++"
    rf"|(?:{_AT}|@)[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++)",
    re.IGNORECASE | re.ASCII,
)
_OBFUSCATION_MARKERS = ("at]", "at)", "at}", "dot")
_DIGIT = re.compile(r"[0-9]")
_DATE = re.compile(r"\d{1,2}([./-])\d{1,2}\1\d{2,4}\b")

# Standard and loose formats for each kind of number. Possessive quantifiers and
# look-behinds keep every search linear in the length of the text.
STANDARD_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LOOSE_NUMBERS = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "card": re.compile(r"[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(
        r"(?<![\w+])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})(?![0-9])"
    ),
}


class Candidate(NamedTuple):
    """A candidate PII span. Offsets are in code points and ``end`` is exclusive.

    A ``certain`` candidate has a standard format and passes validation.
    """

    kind: str
    start: int
    end: int
    value: str
    is_standard: bool

    @property
    def digits(self) -> str:
        return "".join(_DIGIT.findall(self.value))

    @property
    def is_valid(self) -> bool:
        if self.kind == "ip":
            return _is_ip_address(self.value)
        if self.kind == "card":
            return _passes_luhn(self.digits)
        return self.kind == "email" or 8 <= len(self.digits) <= 15

    @property
    def certain(self) -> bool:
        is_short_card = self.kind == "card" and len(self.digits) < 16
        return self.is_standard and not is_short_card and self.is_valid


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate PII spans: the leftmost non-overlapping matches of each pattern."""
    candidates = (
        list(_find_email_candidates(text, _DOMAIN, True)) if "@" in text else []
    )
    lowercase_text = text.lower()
    if any(marker in lowercase_text for marker in _OBFUSCATION_MARKERS):
        candidates += _find_email_candidates(text, _OBFUSCATED_DOMAIN, False)
    if _DIGIT.search(text):
        for patterns in (STANDARD_NUMBERS, LOOSE_NUMBERS):
            candidates += (
                Candidate(kind, *match.span(), match[0], patterns is STANDARD_NUMBERS)
                for kind, pattern in patterns.items()
                for match in pattern.finditer(text)
            )
    return [
        span
        for span in candidates
        if span.kind != "card" or 13 <= len(span.digits) <= 19
    ]


def _find_email_candidates(
    text: str, domain_re: re.Pattern, is_standard: bool
) -> Iterator[Candidate]:
    """Match each domain, then its local part. Matching from every word would be quadratic."""
    min_start = 0
    for match in domain_re.finditer(text):
        prefix = text[min_start : match.start()]
        prefix = prefix if is_standard else prefix.removesuffix(" ")
        start = min_start + len(prefix.rstrip(_LOCAL_PART))
        if start < min_start + len(prefix):
            yield Candidate(
                "email", start, match.end(), text[start : match.end()], is_standard
            )
            min_start = match.end()
        else:
            min_start = match.start()


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def standard_form(span: Candidate, text: str) -> int:
    if span.is_standard and not span.is_valid:
        return AGAINST
    return FOR if span.certain else ABSTAIN


def validator(span: Candidate, text: str) -> int:
    if span.kind == "email":
        return ABSTAIN
    return FOR if span.is_valid else AGAINST


def look_alike(span: Candidate, text: str) -> int:
    """Vote against a number that is a date or is embedded in a longer word or number."""
    is_embedded = re.search(
        r"(\w|\d[.,-])\Z", text[max(span.start - 2, 0) : span.start]
    )
    is_embedded = is_embedded or re.match(r"\w|[.,-]\d", text[span.end : span.end + 2])
    is_date = span.kind == "phone" and len(span.digits) <= 8 and _DATE.match(span.value)
    return AGAINST if span.kind != "email" and (is_embedded or is_date) else ABSTAIN


def gazetteer(span: Candidate, text: str) -> int:
    if span.kind == "email":
        return (
            FOR
            if re.split(r"\W", span.value)[-1].lower() in TOP_LEVEL_DOMAINS
            else AGAINST
        )
    if span.kind == "card":
        return FOR if span.digits.startswith(ISSUER_PREFIXES) else AGAINST
    return (
        FOR
        if span.kind == "phone" and span.value.startswith(DIALLING_PREFIXES)
        else ABSTAIN
    )


def cue_word(span: Candidate, text: str) -> int:
    return (
        FOR
        if POSITIVE_CUES[span.kind].search(_preceding_context(span, text))
        else ABSTAIN
    )


def counter_cue_word(span: Candidate, text: str) -> int:
    """Vote against a span if the nearest preceding cue is negative."""
    after_last_cue = POSITIVE_CUES[span.kind].split(_preceding_context(span, text))[-1]
    return AGAINST if NEGATIVE_CUES.search(after_last_cue) else ABSTAIN


def _preceding_context(span: Candidate, text: str) -> str:
    return text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()


# Prior accuracy of each labeling function.
LABELERS: dict[Callable[[Candidate, str], int], float] = {
    standard_form: 0.99,
    validator: 0.9,
    look_alike: 0.98,
    gazetteer: 0.75,
    cue_word: 0.9,
    counter_cue_word: 0.98,
}
