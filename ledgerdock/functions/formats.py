"""Source-specific number, date and timestamp formats."""

from __future__ import annotations

import re
from dataclasses import dataclass

from ledgerdock.functions.sql import literal, matches_whole

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

# Datetime pattern tokens and the regex for each.
_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[01][0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_TOKEN_REGEX = re.compile("|".join(_TOKEN_PATTERNS))
_SECOND_FRACTION = r"(?:\.[0-9]{1,6})?"


@dataclass(frozen=True)
class Formats:
    """The number and datetime formats of a source, such as `Formats(",", " ", "dd.MM.yyyy")`.

    Patterns consist of yyyy, MM, dd, HH, mm, ss and literal characters. Seconds may be followed
    by a dot and up to six digits. If `timestamp_pattern` is None, no string parses as a timestamp.
    """

    decimal_mark: str = "."
    grouping_mark: str | None = None
    date_pattern: str = ISO_DATE
    timestamp_pattern: str | None = ISO_TIMESTAMP

    def __post_init__(self) -> None:
        if not self.decimal_mark or self.decimal_mark == self.grouping_mark:
            raise ValueError(
                "the decimal mark must be set and differ from the grouping mark"
            )
        _validate_pattern_tokens(self.date_pattern, ISO_DATE)
        _validate_pattern_tokens(self.timestamp_pattern or ISO_TIMESTAMP, ISO_TIMESTAMP)

    def plain_number(self, text: str, max_scale: int | None = None) -> str:
        """Normalize a numeric string to the form `-1234.50`; null if `text` is not a number.

        If `max_scale` is set, any fractional digits beyond it must be zeros.
        """
        digits = "[0-9]++"
        normalized = text
        if self.grouping_mark:
            digits += rf"|[0-9]{{1,3}}(?:{re.escape(self.grouping_mark)}[0-9]{{3}})++"
            normalized = f"replace({normalized}, {literal(self.grouping_mark)})"
        if self.decimal_mark != ".":
            normalized = f"replace({normalized}, {literal(self.decimal_mark)}, '.')"
        fraction = (
            "[0-9]++" if max_scale is None else f"(?=[0-9])[0-9]{{0,{max_scale}}}+0*+"
        )
        regex = rf"-?(?:{digits})(?:{re.escape(self.decimal_mark)}{fraction})?"
        # String comparisons rule out alphabetic values much more cheaply than the regex.
        has_numeric_prefix = f"{text} >= '-' AND {text} < ':'"
        return f"if({has_numeric_prefix} AND {matches_whole(text, regex)}, {normalized}, NULL)"

    def iso_date(self, text: str) -> str:
        """Reformat `text` as yyyy-MM-dd; null if it does not match `date_pattern`."""
        return _reorder_to_iso(text, self.date_pattern, ISO_DATE)

    def iso_timestamp(self, text: str) -> str:
        """Reformat `text` as yyyy-MM-dd HH:mm:ss; null if it does not match the pattern."""
        if self.timestamp_pattern is None:
            return "string(NULL)"
        return _reorder_to_iso(text, self.timestamp_pattern, ISO_TIMESTAMP)


def _validate_pattern_tokens(pattern: str, iso_pattern: str) -> None:
    required = _TOKEN_REGEX.findall(iso_pattern)
    if sorted(_TOKEN_REGEX.findall(pattern)) != sorted(required):
        raise ValueError(
            f"the pattern {pattern!r} must hold each of {', '.join(required)} once"
        )


def _reorder_to_iso(text: str, pattern: str, iso_pattern: str) -> str:
    # Unlike to_date, reordering and casting does not depend on the session time zone.
    def to_named_group(token: re.Match) -> str:
        fraction = _SECOND_FRACTION if token[0] == "ss" else ""
        return f"(?<{token[0]}>{_TOKEN_PATTERNS[token[0]]}{fraction})"

    regex = _TOKEN_REGEX.sub(to_named_group, re.escape(pattern))
    reordered = text
    if pattern != iso_pattern:
        replacement = _TOKEN_REGEX.sub(r"${\g<0>}", iso_pattern)
        reordered = f"regexp_replace({text}, {literal(regex)}, {literal(replacement)})"
    min_length = len(pattern.encode())
    has_valid_length = (
        f"octet_length({text}) {'>=' if 'ss' in pattern else '='} {min_length}"
    )
    return f"if({has_valid_length} AND {matches_whole(text, regex)}, {reordered}, NULL)"
