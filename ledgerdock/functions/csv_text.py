"""SQL expressions to decode and parse CSV text stored in a column (RFC 4180).

Spark's `from_csv` requires one schema for all rows and does not expose a record's field count.
These expressions support a different header in every file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from ledgerdock.functions.sql import literal, matches_whole

# Encodings other than UTF-8 that a source may declare. Each must use one byte per character.
SINGLE_BYTE_ENCODINGS = ("windows-1251",)

# Possessive quantifiers keep the matching linear and iterative on values of any length.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def decode_text(content: str, encoding: str) -> str:
    """Decode bytes with the declared encoding, falling back to UTF-8 if it is unsupported.

    A leading byte-order mark is stripped. The result is null if any byte cannot be decoded.
    """
    return f"regexp_replace({decode_part(content, encoding)}, {literal(_BYTE_ORDER_MARK)}, '')"


def decode_part(content: str, encoding: str) -> str:
    """Decode bytes from the middle of a file like `decode_text`, but preserve U+FEFF."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {decode_single_bytes(content, name)}"
        for name in SINGLE_BYTE_ENCODINGS
    )
    return f"CASE {encoding} {cases} ELSE try_validate_utf8(string({content})) END"


def decode_single_bytes(content: str, encoding: str) -> str:
    """Decode bytes in one of `SINGLE_BYTE_ENCODINGS`; null if any byte is undefined."""
    # Spark supports few charsets, so decode as Latin-1 (one character per byte) and translate.
    latin1, chars = _non_ascii_charmap(encoding)
    text = f"translate(decode({content}, 'ISO-8859-1'), {literal(latin1)}, {literal(chars)})"
    return f"if({is_decodable(content, encoding)}, {text}, NULL)"


def encode_single_bytes(text: str, encoding: str, substitute: str | None = None) -> str:
    """Translate text so that writing it as Latin-1 yields one of `SINGLE_BYTE_ENCODINGS`.

    Unmappable characters are replaced with `substitute`, or fail the job if it is None.
    """
    latin1, chars = _non_ascii_charmap(encoding)
    # Java tests the members of a character class one by one. Translating unmappable characters
    # out of Latin-1 lets a single range match them all.
    unmappable = "".join(
        chr(code) for code in range(128, 256) if chr(code) not in chars
    )
    targets = latin1 + "\N{REPLACEMENT CHARACTER}" * len(unmappable)
    mapped = f"translate({text}, {literal(chars + unmappable)}, {literal(targets)})"
    non_latin1 = literal(r"[^\x00-\xff]")
    if substitute is None:
        encoded = f"if({mapped} RLIKE {non_latin1}, raise_error('a value is not {encoding}'), {mapped})"
    else:
        replacement = re.escape(substitute.translate(str.maketrans(chars, latin1)))
        encoded = f"regexp_replace({mapped}, {non_latin1}, {literal(replacement)})"
    return f"if({is_ascii(text)}, {text}, {encoded})"


def is_ascii(text: str) -> str:
    """Check whether a string is ASCII, and so identical in UTF-8 and `SINGLE_BYTE_ENCODINGS`.

    This only counts bytes, which is much cheaper than translating the string.
    """
    return f"(octet_length({text}) = length({text}) AND is_valid_utf8({text}))"


def is_decodable(content: str, encoding: str) -> str:
    """Check whether bytes are valid in `encoding` (UTF-8 unless in `SINGLE_BYTE_ENCODINGS`)."""
    if encoding not in SINGLE_BYTE_ENCODINGS:
        return f"is_valid_utf8(string({content}))"
    undefined = sorted(
        set(range(128, 256)) - set(_non_ascii_charmap(encoding)[0].encode("latin-1"))
    )
    conditions = [f"NOT contains({content}, X'{byte:02X}')" for byte in undefined]
    return f"({' AND '.join(conditions) or 'true'})"


def split_records(text: str, separator: str = ",") -> str:
    """Split a file's text into records at unquoted LF or CRLF, skipping empty lines."""
    return f"regexp_extract_all({text}, {literal(_record_pattern(separator))}, 0)"


def first_record(text: str, separator: str = ",") -> str:
    """Extract the first record as defined by `split_records`; null if there is none."""
    return f"regexp_substr({text}, {literal(_record_pattern(separator))})"


def ends_inside_quotes(
    line: str, separator: str = ",", quote: str = '"', escape: str = '"'
) -> str:
    """Check whether the first line of a record ends inside a quoted field.

    A quote that does not open its field is treated as a literal character.
    """
    sep_re, quote_re, escape_re = map(re.escape, (separator, quote, escape))
    escaped = f"|{escape_re}.?" if escape not in ("", quote) else ""
    content = f"(?:[^{quote_re}{escape_re}]++|{quote_re}{quote_re}{escaped})*+"
    field = f"(?:{quote_re}{content}{quote_re}|(?!{quote_re}))(?:(?!{sep_re}).)*+"
    is_unclosed = matches_whole(line, f"(?s)(?:{field}{sep_re})*+{quote_re}{content}")
    return f"(contains({line}, {literal(quote)}) AND {is_unclosed})"


def split_fields(record: str, separator: str = ",") -> str:
    """Split a record into fields and strip enclosing quotes; apply `unescape_quotes` afterwards.

    Unescaping here would require a lambda, which Spark's codegen does not support. A field with
    stray or unclosed quotes ends at the next separator and keeps its quotes.
    """
    sep_re = re.escape(separator)
    opening_quote = rf'"(?={_INSIDE_QUOTES}"(?:{sep_re}|\z))'
    field = rf'{sep_re}(?:{opening_quote})?+((?<="){_INSIDE_QUOTES}|[^{sep_re}]*+)'
    quoted_split = (
        f"regexp_extract_all({literal(separator)} || {record}, {literal(field)}, 1)"
    )
    return f"""if(contains({record}, '"'), {quoted_split}, split({record}, {literal(sep_re)}))"""


def unescape_quotes(field: str) -> str:
    """Unescape doubled quotes in a field from `split_fields`."""
    return f"""replace({field}, '""', '"')"""


def normalize_header_name(name: str, rename: Mapping[str, str]) -> str:
    """Trim a header name and apply the `rename` mapping, matching keys case-insensitively."""
    if not rename:
        return f"trim({name})"
    cases = [
        f"WHEN {literal(old.lower())} THEN {literal(new)}"
        for old, new in rename.items()
    ]
    return f"CASE lower(trim({name})) {' '.join(cases)} ELSE trim({name}) END"


def _record_pattern(separator: str) -> str:
    sep_re = re.escape(separator)
    field = rf'(?:"{_INSIDE_QUOTES}")?+(?:[^{sep_re}\r\n]++|\r(?!\n))*+'
    non_empty_line_start = r"(?<![^\n])(?!\r?\n|\z)"
    return f"{non_empty_line_start}{field}(?:{sep_re}{field})*+"


def _non_ascii_charmap(encoding: str) -> tuple[str, str]:
    """Return an encoding's defined bytes above 127, decoded as Latin-1 and as that encoding."""
    chars = bytes(range(128, 256)).decode(encoding, errors="ignore")
    return chars.encode(encoding).decode("latin-1"), chars
