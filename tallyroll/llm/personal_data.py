"""Detect plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again after deobfuscation. Matches from the second pass are mapped
back through the transducers, so all span offsets refer to the original text.
"""

import re
from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame

from tallyroll.llm.disguises import (
    OBFUSCATION_PREFILTER,
    HomoglyphNormalizer,
    TextRewrite,
    ascii_forms,
    bare_ats,
    spelled_digits,
    spelled_signs,
)
from tallyroll.llm.spans import REDACTION_MARKER, Span, scan_and_redact


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Pattern and validator for each kind of PII. The lookbehinds do not affect the matches: they stop a search that
# failed at the start of a long run from being retried at every later character.
_DETECTORS = {
    "email": (
        regex.compile(
            r"(?a)(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


class PersonalDataScanner:
    """Scanner for plain and obfuscated PII.

    Transducer order matters: a bare "at" must be evaluated while the dots after it are still obfuscated.
    """

    def __init__(self, homoglyphs: HomoglyphNormalizer):
        self._transducers = (homoglyphs, spelled_digits, bare_ats, spelled_signs)
        self.hint = f"[0-9@]|{OBFUSCATION_PREFILTER}|{homoglyphs.characters.pattern}"

    def _undisguised(self, source: str) -> Iterator[tuple[str, int, int]]:
        text, rewrites = source, []
        for transducer in self._transducers:
            rewrites.append(TextRewrite(text, transducer(text)))
            text = rewrites[-1].text
        if text == source:
            return

        def map_to_source(start: int, end: int) -> tuple[int, int]:
            for rewrite in reversed(rewrites):
                start, end = rewrite.source_span(start, end)
            return start, end

        yield from (
            (kind, *map_to_source(start, end))
            for kind, start, end in _find_identifiers(text)
        )
        # Spelling out a long number signals intent to share it, so it counts as a phone number without a "+".
        for number in _DETECTORS["card"][0].finditer(text):
            start, end = map_to_source(*number.span())
            is_national = text[
                number.start() - 1 : number.start()
            ] != "+" and not _is_card(number[0])
            if (
                is_national
                and _is_phone(number[0])
                and sum(map(str.isalpha, source[start:end])) >= len(number[0])
            ):
                yield "phone", start, end

    def find(self, text: str) -> list[Span]:
        matches = dict.fromkeys(self._undisguised(text), False) | dict.fromkeys(
            _find_identifiers(text), True
        )
        spans = (Span(*match, is_plain) for match, is_plain in matches.items())
        return sorted(
            spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )


def find_personal_data(
    docs: DataFrame, text_column: str = "text", marker: str = REDACTION_MARKER
) -> DataFrame:
    """Add `spans`, sorted by `KINDS` order and then start offset, and `redacted`, the text with those spans masked.

    Texts are scanned in full, regardless of length. Null or empty texts have no spans and are left unchanged.
    An `ip` has four octets of at most 255, a `card` has 13 to 19 digits that pass the Luhn check, and a `phone`
    has a "+" and 9 to 15 digits. A match that fails validation is not retried as a shorter match. Spans found
    only after deobfuscation have `is_plain` set to false and may overlap plain spans.
    """
    return scan_and_redact(
        docs,
        PersonalDataScanner(HomoglyphNormalizer(ascii_forms())),
        text_column,
        marker,
    )
