"""Format-preserving pseudonymization of calendar dates."""

from __future__ import annotations

import re
from datetime import date, timedelta

from tripmart.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "january february march april may june july august september october november december"
).split()

_SHORT_MONTHS = [month[:3] for month in MONTHS]
_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>(?i:{'|'.join([*MONTHS, *_SHORT_MONTHS])}))"
# The first format that gives a valid date is used: 03/05/2021 is in March and 13/05/2021 in May.
_DATE_FORMATS = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        f"{_YEAR}-{_MONTH}-{_DAY}",
        f"{_YEAR}/{_MONTH}/{_DAY}",
        rf"{_DAY}\.{_MONTH}\.{_YEAR}",
        f"{_MONTH}/{_DAY}/{_YEAR}",
        f"{_DAY}/{_MONTH}/{_YEAR}",
        f"{_DAY}-{_MONTH}-{_YEAR}",
        f"{_MONTH}-{_DAY}-{_YEAR}",
        rf"{_DAY}[ -]{_MONTH_NAME}\.?[ -]{_YEAR}",
        rf"{_MONTH_NAME}\.? {_DAY},? {_YEAR}",
    )
]
DATE_PATTERN = "|".join(
    re.sub(r"\?P<\w+>", "?:", regex.pattern) for regex in _DATE_FORMATS
)


def date_pseudonym(value: str, permutation: Permutation) -> str | None:
    """Return another date in the same format, or None if ``value`` is invalid or out of range.

    Cycle-walks the permutation until it reaches a date whose fields have the original lengths and
    which parses back with the same format. Formats that can represent any date therefore map
    consistently, while a value like "March 5, 2021" always maps to a five-letter month.
    """
    if not (parsed := _read(value)):
        return None
    match, day = parsed
    n_days = (LAST_DAY - FIRST_DAY).days + 1
    while True:
        day = FIRST_DAY + timedelta(
            permutation.of_number((day - FIRST_DAY).days, n_days, "date")
        )
        if (text := _format_like_match(day, match)) and _read(text)[0].re is match.re:
            return text


def _read(value: str) -> tuple[re.Match, date] | None:
    for match in filter(None, (regex.fullmatch(value) for regex in _DATE_FORMATS)):
        month_text = match["month"].lower()
        month = (
            int(month_text)
            if month_text.isdigit()
            else _SHORT_MONTHS.index(month_text[:3]) + 1
        )
        try:
            day = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            return match, day
    return None


def _format_like_match(day: date, match: re.Match) -> str | None:
    """Format ``day`` like the matched date, or return None if any field would change length."""
    chars = list(match.string)
    for name, old in match.groupdict().items():
        if old.isdigit():
            new = str(getattr(day, name)).zfill(len(old))
        else:
            new = (_SHORT_MONTHS if len(old) == 3 else MONTHS)[day.month - 1]
        if len(new) != len(old):
            return None
        chars[slice(*match.span(name))] = (
            b.upper() if a.isupper() else b for a, b in zip(old, new)
        )
    return "".join(chars)
