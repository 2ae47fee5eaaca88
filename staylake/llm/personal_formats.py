"""PII formats: detection patterns, validation and format-preserving permutation."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from itertools import batched
from string import ascii_lowercase, digits
from typing import NamedTuple

from staylake.llm.feistel import KeyedPermutation

# English month names, and the supported date formats in parsing order.
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_LAYOUTS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%d-%m-%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%B %d, %Y",
    "%d %B %Y",
)
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_SYMBOLS_PER_CHUNK = 64


class PiiFormat(NamedTuple):
    """A detection regex and a function that permutes a match, or returns None if it is invalid."""

    pattern: str
    permute: Callable[[str, KeyedPermutation], str | None]


def _permute_email(text: str, cycle: KeyedPermutation) -> str:
    local_part, host = text.split("@")
    return f"{_permute_characters(local_part, (digits, ascii_lowercase), cycle, host.lower())}@{host}"


def _permute_access_key(text: str, cycle: KeyedPermutation) -> str:
    return text[:4] + _permute_characters(
        text[4:], (digits, ascii_lowercase), cycle, "access_key"
    )


def _permute_secret(text: str, cycle: KeyedPermutation) -> str | None:
    name, separator, value = re.split("([=:])", text, maxsplit=1)
    if not _extract_digits(value):
        return None
    hex_preserving_alphabets = digits, ascii_lowercase[:6], ascii_lowercase[6:]
    return (
        name
        + separator
        + _permute_characters(value, hex_preserving_alphabets, cycle, "secret")
    )


def _permute_iban(text: str, cycle: KeyedPermutation) -> str | None:
    country = text[:2]
    check_digits = text[2:4]
    account = text[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, [digits], cycle, "iban")
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number) * 100 % 97:02}"


def _permute_card(text: str, cycle: KeyedPermutation) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the network."""
    if text[-1] != _luhn_check_digit(text[:-1]):
        return None
    payload = text[0] + _permute_characters(
        text[1:-1], [digits], cycle, f"card {text[0]}"
    )
    return payload + _luhn_check_digit(payload)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - i % 2)
        for i, digit in enumerate(_extract_digits(payload)[::-1])
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _permute_ssn(text: str, cycle: KeyedPermutation) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cycle.move_symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ip_address(text: str, cycle: KeyedPermutation) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    ranges = [_OCTETS[len(octet)] for octet in text.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cycle.move_symbols(octets, ranges, "ip_address")))


def _permute_date(text: str, cycle: KeyedPermutation) -> str | None:
    ordinal, date_format = _parse_date(text)
    while date_format:
        (ordinal,) = cycle.move_symbols([ordinal], [_DAYS], "date")
        permuted = date.fromordinal(ordinal).strftime(date_format)
        # Cycle-walk until the result round-trips. Only DD/MM/YYYY can be misparsed (as MM/DD/YYYY).
        if _parse_date(permuted) == (ordinal, date_format):
            return permuted
    return None


def _parse_date(text: str) -> tuple[int, str | None]:
    for date_format in _DATE_LAYOUTS:
        with suppress(ValueError):
            ordinal = datetime.strptime(text, date_format).toordinal()
            if ordinal in _DAYS:
                return ordinal, date_format
    return 0, None


def _permute_phone(text: str, cycle: KeyedPermutation) -> str:
    """Permute a phone number, preserving the first digit of any country code (the world zone)."""
    prefix_length = 2 if text[0] == "+" else len(_extract_digits(text)) - 10
    return text[:prefix_length] + _permute_characters(
        text[prefix_length:], [digits], cycle, "phone"
    )


def _permute_characters(
    text: str, alphabets: Sequence[str], cycle: KeyedPermutation, domain: str
) -> str:
    """Permute characters in the lowercase ``alphabets``, preserving case and other characters."""
    alphabet_by_char = {
        char: alphabet for alphabet in alphabets for char in alphabet + alphabet.upper()
    }
    result = list(text)
    permutable_indices = (i for i, char in enumerate(text) if char in alphabet_by_char)
    for indices in batched(permutable_indices, _SYMBOLS_PER_CHUNK):
        chars = [text[i].lower() for i in indices]
        permuted = cycle.move_symbols(
            chars, [alphabet_by_char[char] for char in chars], domain
        )
        for i, char in zip(indices, permuted):
            result[i] = char.upper() if text[i].isupper() else char
    return "".join(result)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _with_boundaries(pattern: str) -> str:
    """Wrap a pattern in lookarounds so it does not match part of a longer word or number."""
    return rf"(?<!\d[.,/-])(?:{pattern})(?![.,/-]\d|\w)"


FORMATS = {
    "email": PiiFormat(
        r"(?<![.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", _permute_email
    ),
    "access_key": PiiFormat(r"A[KS]IA[A-Z0-9]{16}\b", _permute_access_key),
    "secret": PiiFormat(
        r"""(?=\w++["']? ?[=:])\w*(?i:password|passwd|secret|token|key)["']? ?[=:] ?["']?"""
        r"[\w+/-]{8,}+",
        _permute_secret,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        _permute_iban,
    ),
    "card": PiiFormat(
        _with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _permute_card,
    ),
    "ssn": PiiFormat(_with_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "ip_address": PiiFormat(
        r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d|\w)", _permute_ip_address
    ),
    "date": PiiFormat(
        r"\d{4}-\d\d-\d\d(?=T\d)|"
        + _with_boundaries(r"\d{4}[/-]\d\d?[/-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4}")
        + rf"|(?:(?:{_MONTHS}) \d\d?,|\d\d? (?:{_MONTHS})) \d{{4}}\b",
        _permute_date,
    ),
    "phone": PiiFormat(
        _with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}"
        ),
        _permute_phone,
    ),
}

# Combined regex with one named group per format. Matches cannot start in the middle of a word.
ANY_FORMAT = re.compile(
    r"(?<!\w)(?:{})".format(
        "|".join(f"(?P<{name}>{fmt.pattern})" for name, fmt in FORMATS.items())
    ),
    re.ASCII,
)
# Much cheaper than the combined regex: text that does not match this cannot match any format.
PII_PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
