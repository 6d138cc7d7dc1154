"""Generate format-preserving surrogates for PII entities from a secret key."""

import hmac
import ipaddress
import random
import re
import string
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import cycle, islice

from tripflow.llm.pii_detection import (
    SURNAME,
    parse_date_fields,
    iban_checksum,
    luhn_checksum,
)
from tripflow.llm.pii_names import (
    GENDER_BY_NAME,
    SCRIPTS,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREET_COMPOUND_SUFFIXES,
    STREET_PARTICLES,
    Script,
)

# Lengthen a surrogate by one character after this many collisions, to avoid exhausting its format.
ATTEMPTS_PER_LENGTH = 4

# Keep a birth date within a band of this many years, so that ages in the text remain plausible.
BIRTH_BAND_YEARS = 5

_NUMERIC_KINDS = ("card", "iban", "mac", "phone", "ssn")
_STREET_WORDS = frozenset([*STREET_SUFFIXES, *STREET_PREFIXES, *STREET_PARTICLES])
_NUMBER_OR_WORD_PATTERN = re.compile(r"[0-9]+|[^\W\d]+")


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates that are deterministic for a given key, entity and attempt."""

    key: bytes

    def entity_id(self, kind: str, value: str) -> bytes:
        """Return an HMAC that identifies an entity but does not reveal it without the key."""
        return hmac.digest(self.key, f"{kind}\0{value}".encode(), "sha256")[:16]

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """Return a surrogate of the same kind, gender, script and format, with valid check digits."""
        if kind == "birth_date":
            return self._next_birth_date(value)
        if is_permuted(kind, value):
            return self._next_given_name[value]
        rng = random.Random(self.entity_id(f"{kind}\0{attempt}", value))
        extra_length = attempt // ATTEMPTS_PER_LENGTH
        match kind:
            case "email":
                local_part, _, domain = value.rpartition("@")
                return f"{_randomize_preserving_format(local_part + 'x' * extra_length, rng)}@{self._domain(domain)}"
            case "card":
                body = value[0] + _randomize_preserving_format(
                    value[1:-1] + "0" * extra_length, rng
                )
                return f"{body}{-luhn_checksum(body + '0') % 10}"
            case "iban":
                country = value[:2]
                body = _randomize_preserving_format(value[4:] + "0" * extra_length, rng)
                return f"{country}{98 - iban_checksum(f'{country}00{body}'):02}{body}"
            case "phone" | "ssn":
                first_digit = "0" if value[0] == "0" else rng.choice("2345678")
                return first_digit + _randomize_preserving_format(
                    value[1:] + "0" * extra_length, rng
                )
            case "ip":
                return _generate_ip_address(value, rng, keep_widths=not extra_length)
            case "mac":
                return rng.randbytes(6).hex()
            case "address":
                return _NUMBER_OR_WORD_PATTERN.sub(
                    lambda part: _generate_street_part(part[0], extra_length, rng),
                    value,
                )
            case "secret":
                return _randomize_preserving_format(
                    value + "0" * extra_length, rng, set(value) <= set(string.hexdigits)
                )
        return _generate_fake_name(kind, value, extra_length, rng)

    def _domain(self, domain: str) -> str:
        """Map a domain to the same surrogate for all its addresses, preserving the TLD."""
        name, _, tld = domain.rpartition(".")
        return f"{_randomize_preserving_format(name, random.Random(self.entity_id('domain', domain)))}.{tld}"

    @cached_property
    def _next_given_name(self) -> dict[str, str]:
        """A keyed cyclic permutation of the known given names within each script and gender."""
        permutation = {}
        for script in SCRIPTS.values():
            for names in script.given_names.values():
                permutation.update(self._ring(names.split()))
        return permutation

    def _next_birth_date(self, value: str) -> str:
        """Return the birth date's successor in a keyed cyclic permutation of its band of years.

        Days 1 to 12 are permuted separately, since they may have been written month-first.
        """
        if value not in self._date_rings:
            birth_date = date.fromisoformat(value)
            start_year = birth_date.year - birth_date.year % BIRTH_BAND_YEARS
            bounds = (
                date(year, 1, 1).toordinal()
                for year in (start_year, start_year + BIRTH_BAND_YEARS)
            )
            days = map(date.fromordinal, range(*bounds))
            candidates = (
                day.isoformat()
                for day in days
                if (day.day > 12) == (birth_date.day > 12)
            )
            self._date_rings.update(self._ring(candidates))
        return self._date_rings[value]

    @cached_property
    def _date_rings(self) -> dict[str, str]:
        return {}

    def _ring(self, values: Iterable[str]) -> dict[str, str]:
        shuffled = sorted(values, key=lambda value: self.entity_id("ring", value))
        return dict(zip(shuffled, shuffled[1:] + shuffled[:1]))


def is_permuted(kind: str, value: str) -> bool:
    """Return whether the entity is in a low-cardinality set that is permuted, so cannot collide."""
    return kind == "birth_date" or (kind.endswith("_name") and value in GENDER_BY_NAME)


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and casing of the original mention to the surrogate."""
    if kind == "secret":
        return surrogate
    if kind == "birth_date":
        birth_date = date.fromisoformat(surrogate)
        fields = parse_date_fields(original).items()
        parts = (
            str(getattr(birth_date, name)).zfill(len(part)) for name, part in fields
        )
        return re.sub("[0-9]+", lambda _: next(parts), original)
    if kind == "address":
        word_pairs = zip(original.split(" "), surrogate.split(" "))
        return " ".join(
            match_original_format(old, SURNAME, new) for old, new in word_pairs
        )
    if kind in _NUMERIC_KINDS:
        surrogate_chars = iter(surrogate.upper() if original.isupper() else surrogate)
        formatted = "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        )
        return formatted + "".join(surrogate_chars)
    if original.isupper():
        return surrogate.upper()
    if kind == "email" and len(original) == len(surrogate):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(original, surrogate)
        )
    return surrogate.capitalize() if original[0].isupper() else surrogate


def _randomize_preserving_format(
    value: str, rng: random.Random, hexadecimal: bool = False
) -> str:
    """Randomise digits and letters, preserving script, case and all other characters."""

    def randomize_char(char: str) -> str:
        if not char.isalpha():
            return rng.choice(string.digits) if char.isalnum() else char
        letter = rng.choice("abcdef" if hexadecimal else _get_alphabet(char))
        return letter.upper() if char.isupper() else letter

    return "".join(map(randomize_char, value))


def _get_alphabet(letter: str) -> str:
    """Return the alphabet of the letter's script, or nearby Unicode letters if it is unlisted."""
    if script := _detect_script(letter):
        return script.consonants + script.vowels
    nearby_chars = map(chr, range(ord(letter) & ~63, (ord(letter) | 63) + 1))
    return "".join(
        char
        for char in nearby_chars
        if unicodedata.category(char) == unicodedata.category(letter)
    )


def _detect_script(letter: str) -> Script | None:
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])


def _generate_ip_address(value: str, rng: random.Random, keep_widths: bool) -> str:
    if ":" in value:
        return str(ipaddress.IPv6Address(1 << 125 | rng.getrandbits(125)))
    range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    octet_ranges = (
        range_by_width[len(octet)] if keep_widths else range(256)
        for octet in value.split(".")
    )
    return ".".join(str(rng.choice(octet_range)) for octet_range in octet_ranges)


def _generate_street_part(part: str, extra_length: int, rng: random.Random) -> str:
    """Generate a house number or a pronounceable word of equal length, preserving street types."""
    if part.isdigit():
        return str(
            rng.randrange(10 ** (len(part) - 1), 10 ** (len(part) + extra_length))
        )
    if part in _STREET_WORDS:
        return part
    script = _detect_script(part[0]) or SCRIPTS["LATIN"]
    suffix = next((s for s in STREET_COMPOUND_SUFFIXES if part.endswith(s)), "")
    letter_sets = islice(
        cycle([script.consonants, script.vowels]), len(part) - len(suffix)
    )
    return "".join(map(rng.choice, letter_sets)) + suffix


def _generate_fake_name(
    kind: str, value: str, extra_length: int, rng: random.Random
) -> str:
    """Generate a pronounceable name of similar length, with a suffix implying the same gender."""
    script = _detect_script(value[0])
    if script is None:
        return _randomize_preserving_format(value + value[0] * extra_length, rng)
    if kind == SURNAME:
        suffix = next((s for s in script.surname_endings if value.endswith(s)), "")
    else:
        suffix = script.given_endings[kind.removesuffix("_name")]
    n_syllables = max((len(value) - len(suffix)) // 2, 2) + extra_length
    letter_sets = [script.consonants, *[script.vowels, script.consonants] * n_syllables]
    while (name := "".join(map(rng.choice, letter_sets)) + suffix) in GENDER_BY_NAME:
        continue
    return name
