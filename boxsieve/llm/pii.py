"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds the *anchors* in a text: at-signs, plus signs, digits, URL schemes
and keywords. At each anchor, a small parser extracts a candidate match and validates it. Text
without anchors needs no further scanning. Candidates of the same kind are matched leftmost first
and never overlap, and a candidate that fails validation is discarded entirely. Spans of different
kinds may overlap.

=============  ============================================================================
``email``      ``local@domain.tld``
``ip``         four dot-separated numbers, each at most 255
``card``       14 to 19 digits passing the Luhn check, with optional single spaces or hyphens
``phone``      ``+`` and 10 to 15 digits, with optional spaces, dots, hyphens or parentheses
``spelled``    an email address obfuscated with ``[at]`` or ``(at)``
``ipv6``       an IPv6 address with at least three groups
``login``      ``user:password`` between a URL's scheme and its host
``iban``       a bank account number with valid check digits
``account``    a number after a keyword such as "account no", "SSN" or "passport"
``contact``    a number after a keyword such as "tel" or "fax"
``secret``     a value assigned to a keyword such as "password" or "token"
=============  ============================================================================
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsieve.llm.words import sanitize_text

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
#: Matches the text allowed between a keyword and its number, as in "account no.: 123".
_LABEL_SUFFIX_PATTERN = r"\b\.?(?: ?(?:number|no|nr|id)\b\.?)?(?: is)?[ :#=]{0,3}"


@dataclass(frozen=True)
class Parser:
    """Rule for extracting one kind of PII span at an anchor in ASCII-lowercased text."""

    kind: str
    anchors: Sequence[str]
    #: Regex matched at the candidate's start. If it has groups, the last matched one is the span.
    pattern: str
    #: Characters to scan back over from the anchor to find the candidate's start.
    leftward: str = ""
    is_valid: Callable[[str], bool] = bool


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_extract_digits(text)) <= max_digits


def _is_ip(text: str) -> bool:
    return all(float(octet) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        int(digit) << (position & 1) for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(text.replace(":", " ").split()) >= 3


def _is_iban(text: str) -> bool:
    code = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return len(code) >= 15 and int(number) % 97 == 1


def _is_secret(text: str) -> bool:
    """Reject purely alphabetic values, since a plain word after "token:" is more likely prose."""
    return not text.rstrip(".!?").isalpha()


PARSERS = (
    Parser(
        "email",
        ["@"],
        r"[a-z0-9._%+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
    ),
    Parser(
        "ip",
        [f"{digit}." for digit in string.digits],
        r"[0-9]+(?:\.[0-9]+){3}",
        string.digits,
        _is_ip,
    ),
    Parser("card", string.digits, r"[0-9](?:[ -]?[0-9])+", is_valid=_is_card),
    Parser(
        "phone",
        ["+"],
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_make_digit_count_validator(10, 15),
    ),
    Parser(
        "spelled",
        ["[at]", "(at)", " [at]", " (at)"],
        r"[a-z0-9._%+-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+",
        _EMAIL_LOCAL_CHARS,
    ),
    Parser(
        "ipv6",
        [f"{digit}:" for digit in "0123456789abcdef"],
        r"(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?!:?\w)",
        string.hexdigits,
        _is_ipv6,
    ),
    Parser("login", ["://"], r"://([^\s/@:]+:[^\s/@]+)@"),
    Parser(
        "iban",
        [
            letter + digit
            for letter in string.ascii_lowercase
            for digit in string.digits
        ],
        r"\b[a-z]{2}[0-9]{2} ?[a-z0-9]{4}"
        r"(?: ?(?=[a-z]{0,3}[0-9])[a-z0-9]{4}){1,6}(?: ?[0-9]{1,3})?\b",
        string.ascii_lowercase,
        _is_iban,
    ),
    Parser(
        "account",
        ["account", "acct", "ssn", "social security", "passport", "tax id"],
        rf"\b[a-z]+(?: security)?{_LABEL_SUFFIX_PATTERN}([a-z]{{0,2}}[0-9](?:[ -]?[0-9])+)",
        is_valid=_make_digit_count_validator(6, 20),
    ),
    Parser(
        "contact",
        ["tel", "phone", "mobile", "fax"],
        rf"\b(?:tel|telephone|phone|mobile|fax){_LABEL_SUFFIX_PATTERN}(\(?[0-9][ ().0-9/-]+[0-9])",
        is_valid=_make_digit_count_validator(7, 15),
    ),
    Parser(
        "secret",
        ["password", "passwd", "secret", "token", "apikey", "api key", "_key", "-key"],
        r"""[a-z_-]{1,20}(?: key)?["']? ?[:=] ?(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"',;]{8,}))""",
        is_valid=_is_secret,
    ),
)


class Scanner:
    """Reusable scanner that finds PII spans in one text at a time."""

    def __init__(self, parsers: Sequence[Parser] = PARSERS):
        self._parsers = parsers
        self._patterns = [re.compile(parser.pattern) for parser in parsers]
        self._anchors = ahocorasick.Automaton()
        for parser_idx, parser in enumerate(parsers):
            for anchor in parser.anchors:
                entries = self._anchors.get(anchor, [])
                self._anchors.add_word(anchor, [*entries, (parser_idx, len(anchor))])
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return ``(kind, start, end)`` spans in code points, sorted by start and parser order."""
        lowered = text.encode().lower().decode()
        cursors = [0] * len(self._parsers)
        matches = []
        for anchor_end, entries in self._anchors.iter(lowered):
            for parser_idx, anchor_length in entries:
                parser, start = (
                    self._parsers[parser_idx],
                    anchor_end + 1 - anchor_length,
                )
                if start < cursors[parser_idx]:
                    continue
                while (
                    start > cursors[parser_idx]
                    and lowered[start - 1] in parser.leftward
                ):
                    start -= 1
                if match := self._patterns[parser_idx].match(lowered, start):
                    cursors[parser_idx], group = match.end(), match.lastindex or 0
                    if parser.is_valid(match[group]):
                        matches.append(
                            (match.start(group), parser_idx, match.end(group))
                        )
        return [
            (self._parsers[parser_idx].kind, start, end)
            for start, parser_idx, end in sorted(matches)
        ]

    def redacted(self, text: str) -> str:
        """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_personal_data(
    documents: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Add a ``spans`` column: an array of ``(kind, start, end)``, empty for null text.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    with ties broken by the order of ``parsers``. Rows are processed independently, with no shuffle.
    """

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(parsers)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], _SPANS_TYPE)

    return documents.withColumn("spans", find_spans(sanitize_text()))


def redact(documents: DataFrame, parsers: Sequence[Parser] = PARSERS) -> DataFrame:
    """Replace PII in the ``text`` column with placeholders. Nulls are preserved."""

    @F.arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(parsers)
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array(
                (text and scanner.redacted(text) for text in texts), pa.string()
            )

    return documents.withColumn("text", redact_texts(F.make_valid_utf8("text")))
