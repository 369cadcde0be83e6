"""Detect and mask personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at signs, plus signs, digits, URL schemes
and keywords. A small parser expands each anchor into a candidate span and validates it. Candidates
of the same kind never overlap, and a rejected candidate is not retried from a later offset, so the
runtime is linear in the text length.
"""

import re
from collections.abc import Callable
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import Texts, map_texts

# The first four kinds are detected by format alone, and the next four by a URL scheme or keyword.
# The last two are card and phone numbers whose format is obscured by an adjacent number.
STRUCTURED_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*STRUCTURED_PII_KINDS, "url", "address", "account", "secret", "pan", "tel")

Span = tuple[str, int, int]
# A parser takes the text, the anchor's start and end, and `floor`, the end of the previous candidate
# of the same kind. It returns the candidate as (start, end, is_valid), or None if there is no match.
Candidate = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Candidate]

_EMAIL_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_PHONE_BEFORE_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?= [0-9])")
_URL_REST = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_PERSONAL_URL_PART = re.compile(
    r"^[^/?#@]+@|/~\w|/(?:users?|u|in|profiles?)/\w|[?&](?:user|email|token|key|session)\w*=."
)
_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?,? (?:[A-Z][\w'.-]{0,24} ){1,3}\Z"
)
_MAX_HOUSE_AND_STREET_LENGTH = 86
_KEYWORD_SUFFIX = r"(?i:[ _]?(?:number|no\.?|id))?(?: is)?[ :=#]{1,4}"
_IBAN = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT_NUMBER = re.compile(_KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,19}+)\b")
_ASSIGNED_SECRET = re.compile(
    r"""["']? {0,3}[:=] {0,3}["']?([\w+/=.~!@#$%^&*-]{7,}[\w=])"""
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _passes_luhn(card_digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate:
    domain = _DOMAIN.match(text, end)
    email_start = start
    while (
        domain
        and email_start > floor
        and text[email_start - 1] in _EMAIL_LOCAL_PART_CHARS
    ):
        email_start -= 1
    return (email_start, domain.end(), True) if email_start < start else None


def _parse_ip(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match.group().split(".")]
    in_range = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return start, match.end(), len(octets) == 4 and in_range


def _parse_card(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _GROUPED_DIGITS.match(text, start)
    card_digits = _extract_digits(match.group())
    return (
        start,
        match.end(),
        13 <= len(card_digits) <= 19 and _passes_luhn(card_digits),
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _PHONE_NUMBER.match(text, end)
    return match and (
        start,
        match.end(),
        9 <= len(_extract_digits(match.group())) <= 15,
    )


def _parse_embedded_card(text: str, start: int, end: int, floor: int) -> Candidate:
    end = _DIGITS.match(text, start).end()
    adjacent_text = (text[max(start - 2, 0) : start][::-1], text[end : end + 2])
    is_card = 13 <= end - start <= 19 and _passes_luhn(_extract_digits(text[start:end]))
    return (
        start,
        end,
        is_card and any(re.fullmatch("[ -][0-9]", side) for side in adjacent_text),
    )


def _parse_embedded_phone(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _PHONE_BEFORE_NUMBER.match(text, end)
    return match and (start, match.end(), not _parse_phone(text, start, end, floor)[2])


def _parse_url(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _URL_REST.match(text, end)
    return match and (
        start,
        match.end(),
        bool(_PERSONAL_URL_PART.search(match.group())),
    )


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Candidate:
    if text[end : end + 1].isalnum():
        return None
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _MAX_HOUSE_AND_STREET_LENGTH), start
    )
    return match and (match.start(), end, True)


def _parse_account(text: str, start: int, end: int, floor: int) -> Candidate:
    if text[start - 1 : start].isalpha():
        return None
    if match := _IBAN.match(text, end):
        iban = match.group(1).replace(" ", "")
        numeric_iban = int(
            "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
        )
        return *match.span(1), numeric_iban % 97 == 1
    match = _ACCOUNT_NUMBER.match(text, end)
    return match and (*match.span(1), True)


def _parse_secret(text: str, start: int, end: int, floor: int) -> Candidate:
    match = _ASSIGNED_SECRET.match(text, end)
    return match and (*match.span(1), bool(_extract_digits(match.group(1))))


# Parser and anchors for each PII kind. Keywords also match in capitalised and uppercase form.
_RULES: dict[str, tuple[Parser, tuple[str, ...]]] = {
    "email": (_parse_email, ("@",)),
    "ip": (_parse_ip, tuple(digits)),
    "card": (_parse_card, tuple(digits)),
    "phone": (_parse_phone, ("+",)),
    "url": (_parse_url, ("http://", "https://", "ftp://", "ssh://")),
    "address": (
        _parse_street_address,
        ("Street", "Avenue", "Road", "Lane", "Boulevard", "Drive"),
    ),
    "account": (_parse_account, ("account", "acct", "iban", "ssn", "passport")),
    "secret": (
        _parse_secret,
        ("token", "password", "passwd", "secret", "api_key", "apikey"),
    ),
    "pan": (_parse_embedded_card, tuple(digits)),
    "tel": (_parse_embedded_phone, ("+",)),
}


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and possible PII kinds."""
    kinds_by_anchor: dict[str, list[str]] = {}
    for kind, (_, anchors) in _RULES.items():
        for anchor in anchors:
            for variant in {anchor, anchor.capitalize(), anchor.upper()}:
                kinds_by_anchor.setdefault(variant, []).append(kind)
    automaton = ahocorasick.Automaton()
    for variant, kinds in kinds_by_anchor.items():
        automaton.add_word(variant, (len(variant), kinds))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in `PII_KINDS` order) and then start offset."""
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in PII_KINDS}
    last_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for last_index, (length, kinds) in automaton.iter(text):
        anchor_start = last_index + 1 - length
        for kind in kinds:
            parse = _RULES[kind][0]
            floor = last_end_by_kind[kind]
            if anchor_start >= floor and (
                candidate := parse(text, anchor_start, last_index + 1, floor)
            ):
                start, last_end_by_kind[kind], is_valid = candidate
                if is_valid:
                    spans_by_kind[kind].append((kind, start, last_end_by_kind[kind]))
    return [span for spans in spans_by_kind.values() for span in spans]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join((*parts, text[cursor:]))


def _decode_texts(texts: Texts) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]


def find_personal_data(documents_df: DataFrame, text: str = "text") -> DataFrame:
    """Add a `spans` column with each PII match's `kind`, `start` and exclusive `end` in code points.

    Spans of different kinds may overlap. Null and empty texts have no spans. Each row is scanned
    independently and in full, without a shuffle, so duplicate rows are preserved and empty input
    produces empty output. Other columns are preserved, but an existing `spans` is overwritten.
    """
    automaton = build_anchor_automaton()
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [find_pii_spans(doc, automaton) for doc in _decode_texts(texts)],
            pa.list_(span_type),
        )

    spans = map_texts(
        scan_batch, "array<struct<kind string, start bigint, end bigint>>", text
    )
    return documents_df.withColumn("spans", spans)


def mask_personal_data(documents_df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`, merging overlaps.

    Null texts, texts with no detected PII, and all other columns are left unchanged.
    """
    automaton = build_anchor_automaton()

    def mask_batch(texts: Texts) -> pa.Array:
        findings = (
            (doc, find_pii_spans(doc, automaton)) for doc in _decode_texts(texts)
        )
        return pa.array(
            [_mask_spans(doc, spans) if spans else None for doc, spans in findings],
            "utf8",
        )

    return documents_df.withColumn(
        text, F.coalesce(map_texts(mask_batch, "string", text), text)
    )
