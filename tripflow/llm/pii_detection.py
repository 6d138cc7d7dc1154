"""Detect PII (names, identifiers and addresses) and secrets in a single text."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

import regex

from tripflow.llm.pii_names import (
    GENDER_BY_NAME,
    INTRODUCTIONS,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREET_COMPOUND_SUFFIXES,
    STREET_PARTICLES,
    TITLES,
)

SURNAME = "surname"


class Mention(NamedTuple):
    """An entity mention spanning characters ``start`` to ``end``, with its normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
    )


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def parse_date_fields(written: str) -> dict[str, str]:
    """Split a numeric date into fields, in input order. Ambiguous dates are parsed day-first."""
    parts = regex.findall("[0-9]+", written)
    if len(parts[0]) == 4:
        return dict(zip(("year", "month", "day"), parts))
    order = ("month", "day", "year") if int(parts[1]) > 12 else ("day", "month", "year")
    return dict(zip(order, parts))


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_secret(written: str) -> str | None:
    return written if _strip_non_alphanumeric(written) else None


def _parse_birth_date(written: str) -> str | None:
    try:
        return date(
            **{name: int(part) for name, part in parse_date_fields(written).items()}
        ).isoformat()
    except ValueError:
        return None


def _parse_card(written: str) -> str | None:
    return (
        digits
        if luhn_checksum(digits := _strip_non_alphanumeric(written)) == 0
        else None
    )


def _parse_iban(written: str) -> str | None:
    return (
        iban if iban_checksum(iban := _strip_non_alphanumeric(written)) == 1 else None
    )


def _parse_phone(written: str) -> str | None:
    return (
        digits if 7 <= len(digits := _strip_non_alphanumeric(written)) <= 13 else None
    )


def _parse_ip_address(written: str) -> str | None:
    try:
        return str(ipaddress.ip_address(written))
    except ValueError:
        return None


class _Detector(NamedTuple):
    """A regex matching exactly the span to replace, run only if its ``clue`` prefilter matches."""

    kind: str
    clue: str
    pattern: str
    value: Callable[[str], str | None]


_PREFILTERS = {
    "digit": "0123456789",
    "at": "@",
    "assignment": "=:",
    "key": ("AKIA", "ASIA", "_", "-"),
    "token": ("eyJ", "Bearer"),
}

_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_HOUSE_NUMBER_PATTERN = r"[1-9][0-9]{0,4}[A-Za-z]?"
_PREFIXED_STREET_PATTERN = (
    rf"(?i:{'|'.join(STREET_PREFIXES)})(?: (?:{'|'.join(STREET_PARTICLES)})){{0,2}}"
    rf"(?: {_NAME_PATTERN}){{1,3}}"
)
_ADDRESS_PATTERNS = (
    rf"{_HOUSE_NUMBER_PATTERN}(?: {_NAME_PATTERN}){{1,3}} (?:{'|'.join(STREET_SUFFIXES).title()})",
    rf"{_HOUSE_NUMBER_PATTERN},? {_PREFIXED_STREET_PATTERN}",
    rf"{_PREFIXED_STREET_PATTERN},? {_HOUSE_NUMBER_PATTERN}",
    rf"\p{{Lu}}\p{{Ll}}{{2,30}}(?:{'|'.join(STREET_COMPOUND_SUFFIXES)}) [1-9][0-9]{{0,2}}[a-z]?",
)

# If two matches start at the same offset, the earlier detector takes precedence. ``\K`` excludes
# the prefix, such as a config key or country code, from the match so that it is not replaced.
_DETECTORS = (
    _Detector("secret", "at", r"://[^\s:/@]++:\K[^\s/@]++(?=@)", _parse_secret),
    _Detector(
        "email", "at", r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+", str.lower
    ),
    _Detector("secret", "key", r"\b(?:AKIA|ASIA)\K[A-Z0-9]{16}\b", str),
    _Detector(
        "secret", "key", r"\b(?:gh[pousr]_|sk[-_]|xox[abp]-)\K[A-Za-z0-9_-]{20,}", str
    ),
    _Detector(
        "secret",
        "assignment",
        r"""(?i)(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']?[ \t]*+"""
        r"""(?:=[ \t]*+["']?|:[ \t]*+(?:["']|(?=\S{0,40}\d)))\K(?=\S{0,5}\w)[^\s"',;]{6,}(?<!\.)""",
        _parse_secret,
    ),
    _Detector(
        "secret",
        "token",
        r"(?a)(?<![\w-])eyJ\K[\w-]{8,}+(?:\.[\w-]{8,}+){2}",
        _parse_secret,
    ),
    _Detector(
        "secret",
        "token",
        r"(?a)\bBearer \K(?!eyJ)(?=\S{0,40}\d)[\w.~+/-]{16,}(?<!\.)",
        _parse_secret,
    ),
    _Detector(
        "secret",
        "key",
        r"PRIVATE KEY-----\s*+\K[A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]++)*+(?=\s*-----END)",
        _parse_secret,
    ),
    _Detector(
        "mac",
        "digit",
        r"(?i)(?<![\w-]|\b[0-9a-f]{2}:)[0-9a-f]{2}([:-])(?:[0-9a-f]{2}\1){4}[0-9a-f]{2}(?!\1?\w)",
        lambda written: _strip_non_alphanumeric(written).lower(),
    ),
    _Detector(
        "birth_date",
        "digit",
        r"(?i)\b(?:born(?: on)?|date of birth|dob|geboren am|née? le|nacid[ao] el):? \K"
        r"(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[12][0-9]{3}|[12][0-9]{3}-[0-9]{2}-[0-9]{2})\b",
        _parse_birth_date,
    ),
    _Detector("address", "digit", rf"\b(?:{'|'.join(_ADDRESS_PATTERNS)})\b", str.lower),
    _Detector(
        "iban",
        "digit",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _parse_iban,
    ),
    _Detector(
        "card",
        "digit",
        r"(?<![\w+])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}\b",
        _parse_card,
    ),
    _Detector("card", "digit", r"\b3[0-9]{3}([ -])[0-9]{6}\1[0-9]{4,5}\b", _parse_card),
    _Detector(
        "ssn",
        "digit",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _strip_non_alphanumeric,
    ),
    _Detector(
        "ip",
        "digit",
        r"(?<!\w|\d\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.\d)",
        _parse_ip_address,
    ),
    _Detector(
        "ip",
        "assignment",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7}(?![\w:])",
        _parse_ip_address,
    ),
    _Detector(
        "phone",
        "digit",
        r"(?<![\w+])\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?\K"
        r"(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|\(?[0-9]{1,5}\)?(?:[ .-]?[0-9]){5,9})(?!\d)",
        _parse_phone,
    ),
    _Detector(
        "phone",
        "digit",
        r"(?<!\w)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        _parse_phone,
    ),
    _Detector(
        "phone",
        "digit",
        r"(?i)\b(?:t[eé]l|telefon|teléfono|t[eé]l[eé]phone|phone|mobile|fax)\.?:? \K"
        r"\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){5,9}(?!\d)",
        _parse_phone,
    ),
)
_DETECTOR_PATTERNS = [regex.compile(detector.pattern) for detector in _DETECTORS]

_CAPITALISED_PATTERN = regex.compile(r"\p{Lu}\p{Ll}++")
_NAME_OR_UPPERCASE_PATTERN = regex.compile(rf"\b(?:{_NAME_PATTERN}|\p{{Lu}}{{2,}}+)\b")
_FOLLOWING_NAMES_PATTERN = regex.compile(
    rf"(?:\.? (?:\p{{Lu}}\. )?({_NAME_PATTERN})\b)(?: ({_NAME_PATTERN})\b)?"
)
_NAME_PREFIXES = frozenset([*TITLES, *map(str.capitalize, GENDER_BY_NAME)])
_INTRODUCED_NAME_PATTERN = regex.compile(
    rf"\b(?i:{'|'.join(INTRODUCTIONS)}) ({_NAME_PATTERN})\b(?: ({_NAME_PATTERN})\b)?"
)


def find_mentions(text: str) -> list[Mention]:
    """Return mentions sorted by offset. If mentions overlap, keep the one that starts first."""
    pattern_mentions = list(_find_pattern_mentions(text))
    emails = [mention.value for mention in pattern_mentions if mention.kind == "email"]
    non_overlapping: list[Mention] = []
    for mention in sorted(
        [*pattern_mentions, *_find_name_mentions(text, emails)], key=lambda m: m.start
    ):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    matched_prefilters = {
        name
        for name, markers in _PREFILTERS.items()
        if any(marker in text for marker in markers)
    }
    for detector, pattern in zip(_DETECTORS, _DETECTOR_PATTERNS):
        for match in (
            pattern.finditer(text) if detector.clue in matched_prefilters else ()
        ):
            if value := detector.value(match[0]):
                yield Mention(*match.span(), detector.kind, value)


def _find_name_mentions(text: str, emails: Sequence[str]) -> Iterator[Mention]:
    """Detect person names, then yield every occurrence of their parts in the text.

    For example, "Maria Lopez" also makes "Lopez" and "LOPEZ" match, earlier or later in the text.
    """
    kind_by_part: dict[str, str] = {}
    for name in (
        *_find_prefixed_names(text),
        *_find_introduced_names(text),
        *_find_names_from_emails(text, emails),
    ):
        parts = [part.lower() for part in name if part and part not in TITLES]
        for part in parts:
            gender = GENDER_BY_NAME.get(part) or (
                part != parts[-1] and TITLES.get(name[0])
            )
            kind_by_part.setdefault(part, f"{gender}_name" if gender else SURNAME)
    for word in _NAME_OR_UPPERCASE_PATTERN.finditer(text) if kind_by_part else ():
        if kind := kind_by_part.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def _find_prefixed_names(text: str) -> Iterator[tuple]:
    """Yield names that start with a title or a known given name."""
    if _NAME_PREFIXES.isdisjoint(_CAPITALISED_PATTERN.findall(text)):
        return
    for word in _NAME_OR_UPPERCASE_PATTERN.finditer(text):
        following = (
            _FOLLOWING_NAMES_PATTERN.match(text, word.end())
            if word[0] in _NAME_PREFIXES
            else None
        )
        if following and (word[0] in TITLES or not following[0].startswith(".")):
            yield word[0], *following.groups()


def _find_introduced_names(text: str) -> list[tuple]:
    """Return names that follow a phrase such as "my name is"."""
    lower_text = text.lower()
    return (
        _INTRODUCED_NAME_PATTERN.findall(text)
        if any(phrase in lower_text for phrase in INTRODUCTIONS)
        else []
    )


def _find_names_from_emails(text: str, emails: Sequence[str]) -> Iterator[tuple]:
    """Yield pairs of adjacent capitalised words that match the local part of one of ``emails``."""
    local_parts = {
        tuple(regex.findall(r"\p{L}+", email.partition("@")[0])) for email in emails
    }
    for first, second in pairwise(
        _NAME_OR_UPPERCASE_PATTERN.finditer(text) if local_parts else ()
    ):
        left = _strip_non_alphanumeric(first[0]).lower()
        right = _strip_non_alphanumeric(second[0]).lower()
        if (
            text[first.end() : second.start()] == " "
            and {(left, right), (right, left)} & local_parts
        ):
            yield first[0], second[0]
