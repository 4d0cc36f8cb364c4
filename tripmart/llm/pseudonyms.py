"""Deterministic, format-preserving pseudonymization of personal data (PII).

Candidates are matched by regex, validated by checksum or calendar rules, and mapped to another
valid value of the same format by a keyed permutation. No lookup table is needed, so there is no
shuffle, and runs with the same key map equal values to equal pseudonyms. Separators are preserved
and don't affect the pseudonym.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.llm.dates import DATE_PATTERN, date_pseudonym
from tripmart.llm.feistel import Permutation
from tripmart.llm.frames import make_arrow_udf, with_struct_fields

MIN_KEY_BYTES = 16

# Every format matches this prefilter, which lets most texts and lines skip the full regex.
_PREFILTER_PATTERN = r"[0-9@=:]|A[KS]IA"
# Longer secrets are permuted in chunks, because the cost is quadratic in their length.
_MAX_PART_LENGTH = 256
_NUMBER_START = r"(?<!\w)(?<!\d[-./])"
_NUMBER_END = r"(?![-./]?\d|\w)"


class PiiFormat(NamedTuple):
    """A regex without capture groups, and a pseudonymizer that returns None for invalid matches."""

    pattern: str
    pseudonym: Callable[[str, Permutation], str | None]


def pseudonymize(
    docs: DataFrame, key: bytes, reverse: bool = False, counts: str | None = "pii"
) -> DataFrame:
    """Pseudonymize valid ``FORMATS`` matches in ``text``, counting them in the ``counts`` column.

    Everything else is unchanged, including numbers that fail validation. Text length and nulls are
    preserved. With ``reverse``, the same key restores the original values. Anyone with the key can
    do this, so keep it secret.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes")
    permutation = Permutation(key, reverse)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        counts_by_row = [[]] * len(texts)
        replacements = []
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            text, pii_counts = pseudonymize_text(texts[row].as_py(), permutation)
            replacements.append(text)
            counts_by_row[row] = sorted(pii_counts.items())
        fields = {
            "text": pc.replace_with_mask(
                texts, is_candidate, pa.array(replacements, texts.type)
            )
        }
        if counts:
            fields[counts] = pa.array(counts_by_row, pa.map_(pa.string(), pa.int64()))
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return_schema = "text string" + (
        f", `{counts}` map<string, long>" if counts else ""
    )
    return with_struct_fields(
        docs, make_arrow_udf(pseudonymize_batch, return_schema)("text")
    )


def pseudonymize_text(text: str, permutation: Permutation) -> tuple[str, Counter[str]]:
    """Return the pseudonymized text and the number of replacements per PII type."""
    pii_counts: Counter[str] = Counter()

    def pseudonymize_line(line: str) -> str:
        parts, last_end = [], 0
        for match, pseudonym in _iter_valid_matches(line, permutation):
            parts += [line[last_end : match.start()], pseudonym]
            pii_counts[match.lastgroup] += 1
            last_end = match.end()
        return "".join([*parts, line[last_end:]])

    lines = (
        pseudonymize_line(line) if re.search(_PREFILTER_PATTERN, line) else line
        for line in text.split("\n")
    )
    return "\n".join(lines), pii_counts


def luhn_check_digit(number: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _iter_valid_matches(
    line: str, permutation: Permutation
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid match with its pseudonym.

    A greedy match may extend into the next number, so invalid matches are shortened and retried.
    """
    search_start = 0
    while match := _COMBINED_PATTERN.search(line, search_start):
        search_start = match.start() + 1
        while match:
            if pseudonym := FORMATS[match.lastgroup].pseudonym(match[0], permutation):
                yield match, pseudonym
                search_start = match.end()
                break
            retry_end = max(line.rfind(" ", *match.span()), match.start())
            match = _COMBINED_PATTERN.match(line, match.start(), retry_end)


def _pseudonymize_card(value: str, permutation: Permutation) -> str | None:
    number = _extract_digits(value)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    body = number[0] + _permute_alphanumeric(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _apply_layout(value, body + luhn_check_digit(body))


def _pseudonymize_iban(value: str, permutation: Permutation) -> str | None:
    country = value[:2]
    account = value[4:].replace(" ", "")
    if iban_check_digits(country, account) != value[2:4]:
        return None
    account = _permute_alphanumeric(account, permutation, f"iban {country}")
    return _apply_layout(
        value, country + iban_check_digits(country, account) + account, r"\w"
    )


def _pseudonymize_phone(value: str, permutation: Permutation) -> str | None:
    """Preserve the zone digit, so North American numbers map the same with or without the 1."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    zone = number[0] if value[0] == "+" or len(number) > 10 else ""
    return _apply_layout(
        value, zone + _permute_alphanumeric(number[len(zone) :], permutation, "phone")
    )


def _pseudonymize_ssn(value: str, permutation: Permutation) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        return not re.search(r"^(000|666|9)|-00-|0000$", number)

    if not is_valid_ssn(value):
        return None
    while not is_valid_ssn(value := _permute_alphanumeric(value, permutation, "ssn")):
        pass
    return value


def _pseudonymize_ip_address(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    ranges_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octets = value.split(".")
    if any(int(octet) not in ranges_by_length[len(octet)] for octet in octets):
        return None
    alphabets = ["".join(map(chr, ranges_by_length[len(octet)])) for octet in octets]
    permuted = permutation.of_characters(
        "".join(chr(int(o)) for o in octets), alphabets, "ip"
    )
    return ".".join(str(ord(octet)) for octet in permuted)


def _pseudonymize_email(value: str, permutation: Permutation) -> str:
    """Pseudonymize all but the top-level domain. Addresses on the same host still share a host."""
    mailbox, domain = value.split("@")
    host, tld = domain.rsplit(".", 1)
    mailbox = _permute_alphanumeric(mailbox, permutation, "mailbox")
    return f"{mailbox}@{_permute_alphanumeric(host, permutation, 'host')}.{tld}"


def _pseudonymize_access_key(value: str, permutation: Permutation) -> str:
    return value[:4] + _permute_alphanumeric(value[4:], permutation, "access key")


def _pseudonymize_assigned_secret(value: str, permutation: Permutation) -> str | None:
    """Pseudonymize an assigned secret, skipping values without digits as they are likely prose."""
    prefix, secret = re.fullmatch(r"(.*?[=:][ \"']*)(.*)", value).groups()
    return (
        prefix + _permute_alphanumeric(secret, permutation, "secret")
        if _extract_digits(secret)
        else None
    )


def _permute_alphanumeric(text: str, permutation: Permutation, tweak: str) -> str:
    """Map digits to digits and letters to letters. Case is kept but doesn't affect the mapping."""
    lowered = text.lower()
    alphabets = [
        digits if c in digits else ascii_lowercase if c.isalpha() else c
        for c in lowered
    ]
    slices = (
        slice(pos, pos + _MAX_PART_LENGTH)
        for pos in range(0, len(text), _MAX_PART_LENGTH)
    )
    permuted = "".join(
        permutation.of_characters(lowered[s], alphabets[s], tweak) for s in slices
    )
    return "".join(
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(text, permuted)
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _apply_layout(
    layout: str, characters: str, placeholder_pattern: str = r"\d"
) -> str:
    remaining = iter(characters)
    return re.sub(placeholder_pattern, lambda _: next(remaining), layout)


def _number(*patterns: str) -> str:
    return f"{_NUMBER_START}(?:{'|'.join(patterns)}){_NUMBER_END}"


FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
        _pseudonymize_email,
    ),
    "secret": PiiFormat(
        r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?[\w+/-]{8,}",
        _pseudonymize_assigned_secret,
    ),
    "access_key": PiiFormat(r"\bA[KS]IA[0-9A-Z]{16}\b", _pseudonymize_access_key),
    "iban": PiiFormat(
        r"\b[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)\b",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        _number(r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"),
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(_number(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "phone": PiiFormat(
        _number(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d{2,4}){2,5}",
        ),
        _pseudonymize_phone,
    ),
    "ip_address": PiiFormat(
        _number(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    "date": PiiFormat(
        _number(DATE_PATTERN) + rf"|{_NUMBER_START}\d{{4}}-\d\d-\d\d(?=T\d)",
        date_pseudonym,
    ),
}
_COMBINED_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{format_.pattern})" for kind, format_ in FORMATS.items()),
    re.ASCII,
)
