"""Text normalizers that deobfuscate addresses and numbers while tracking offsets into the source text."""

import re
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

Edit = tuple[int, int, str]

# Cyrillic, Greek and punctuation homoglyphs, followed by their ASCII equivalents in the same order.
_CONFUSABLES = (
    "авсеһіјкморԛѕтухАВСЕНІЈКМОРЅТУХ" "αικνορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。｡·",
    "abcehijkmopqstyxABCEHIJKMOPSTYX" "aikvoptuABEZHIKMNOPTYX" "------...",
)
# The digits from 0 to 9 in English, Spanish, French and German.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_DIGITS = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# In isolation, these are far more likely to be ordinary words than digits.
_AMBIGUOUS_DIGIT_NAMES = ("oh", "un")
_MAX_GROUP_LENGTH = 4
_AT = "at|arroba|arobase"
_DOT = "dot|punto|point|punkt"
# Top-level domains: the common generic ones, plus any two letters that are not a common English word.
_TLD_PATTERN = (
    "com|org|net|edu|gov|info|biz|dev|app|xyz|example|test|invalid"
    "|(?!an|as|at|be|by|do|he|if|in|is|it|my|no|of|on|or|so|to|up|we)[a-z]{2}"
)
_OPEN, _CLOSE = r"[(\[{<]", r"[)\]}>]"

_DIGIT_NAME = f"(?:{'|'.join(_DIGITS)})"
_SPELLED_DIGITS_PATTERN = re.compile(
    rf"\b{_DIGIT_NAME}\b(?:(?:, | - |[ -]){_DIGIT_NAME}\b)*+", re.IGNORECASE
)
_OBFUSCATED_SYMBOL_PATTERN = re.compile(
    rf"""(?P<at>\ ?{_OPEN}\ ?(?:{_AT}|@)\ ?{_CLOSE}\ ?|_(?:{_AT})_|\ @\ )
       | (?P<dot>\ ?{_OPEN}\ ?(?:{_DOT}|\.)\ ?{_CLOSE}\ ?|_(?:{_DOT})_|(?<=\w)\ (?:{_DOT}|\.)\ (?=\w))
       | (?P<dash>(?<=[0-9])\ (?:dash|hyphen)\ (?=[0-9]))
       | (?P<plus>\bplus\ ?(?=[0-9]))""",
    re.IGNORECASE | re.VERBOSE,
)
_SYMBOL_REPLACEMENTS = {"at": "@", "dot": ".", "dash": "-", "plus": "+"}
# Treat a bare "at" as an ordinary word, as in "read it at example.org", unless it is uppercase within lowercase
# text, the domain is also obfuscated, or the preceding word looks like an email local part.
_BARE_AT = re.compile(
    rf"""(?<=[a-z0-9])\ AT\ (?=[a-z0-9])
       | (?i:\ (?:{_AT})\ (?=[a-z0-9.-]++\ ?{_OPEN}\ ?(?:{_DOT}|\.)\ ?{_CLOSE}))
       | (?i:\ (?:{_AT})\ (?=(?:[a-z0-9.-]++\ (?:{_DOT})\ )+(?:{_TLD_PATTERN})\b))
       | (?P<after_mailbox>(?i:\ (?:{_AT})\ (?=(?:[a-z0-9-]++\.)+(?:{_TLD_PATTERN})\b)))""",
    re.VERBOSE,
)
_MAILBOX_END = re.compile(r"[A-Za-z](?:[._][A-Za-z0-9]+|[0-9]+)\Z")
_MAX_MAILBOX_LENGTH = 64

# RE2 prefilter that matches any text in which words would be rewritten to two digits or to the "@" of an address.
OBFUSCATION_PREFILTER = (
    rf"(?i:{_DIGIT_NAME}(?:, | - |[ .-]){_DIGIT_NAME}|[(\[{{<_] ?(?:{_AT}|{_DOT}|\.) ?[)\]}}>_]"
    rf"| (?:{_DOT}|\.|dash|hyphen) |plus ?{_DIGIT_NAME}| (?:{_AT}) [^ .]+\.\S)"
)


class TextRewrite:
    """Edited text with an offset mapping back to the source. Edits must be sorted and non-overlapping."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        parts, source_pos, output_pos = [], 0, 0
        self._starts = [-1]
        self._ends = [0]
        self._sources = [(0, 0)]
        for start, end, replacement in edits:
            parts += [source[source_pos:start], replacement]
            self._starts.append(output_pos + start - source_pos)
            source_pos = end
            output_pos = self._starts[-1] + len(replacement)
            self._ends.append(output_pos)
            self._sources.append((start, end))
        self.text = "".join([*parts, source[source_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span [`start`, `end`) in the rewritten text to the corresponding source span."""
        first = bisect_right(self._starts, start) - 1
        last = bisect_left(self._starts, end) - 1
        start_offset = start - self._ends[first]
        end_offset = end - self._ends[last]
        source_start = (
            self._sources[first][1] + start_offset
            if start_offset >= 0
            else self._sources[first][0]
        )
        return source_start, self._sources[last][1] + max(end_offset, 0)


@cache
def ascii_forms() -> dict[str, str]:
    """Map homoglyphs, styled characters and non-ASCII digits to ASCII, and invisible characters to an empty string."""
    mapping = {}
    for char in map(chr, range(128, sys.maxunicode + 1)):
        category = unicodedata.category(char)
        if category == "Cf":
            mapping[char] = ""
        elif category == "Nd":
            mapping[char] = str(unicodedata.digit(char))
        elif (
            category[0] != "C"
            and len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            mapping[char] = normalized
    return mapping | dict(zip(*_CONFUSABLES, strict=True))


class HomoglyphNormalizer:
    """Generates edits that replace homoglyphs with their ASCII equivalents and remove invisible characters."""

    def __init__(self, mapping: dict[str, str]):
        self._forms = mapping
        consecutive_groups = groupby(
            enumerate(sorted(mapping)), key=lambda entry: ord(entry[1]) - entry[0]
        )
        runs = ([char for _, char in run] for _, run in consecutive_groups)
        self.characters = re.compile(
            "[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + "]"
        )

    def __call__(self, text: str) -> Iterator[Edit]:
        return (
            (*match.span(), self._forms[match[0]])
            for match in self.characters.finditer(text)
        )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits such as "four one five" to "415". Skip runs of one distinct word that are ambiguous or too long."""
    for match in _SPELLED_DIGITS_PATTERN.finditer(text):
        words = re.findall(r"\w+", match[0].lower())
        if (
            len(set(words)) > 1
            or words[0] not in _AMBIGUOUS_DIGIT_NAMES
            and len(words) <= _MAX_GROUP_LENGTH
        ):
            yield *match.span(), "".join(_DIGITS.get(word, word) for word in words)


def bare_ats(text: str) -> Iterator[Edit]:
    """Yield edits that replace the word "at" with "@" where the context indicates an email address."""
    for match in _BARE_AT.finditer(text):
        start = match.start()
        if not match["after_mailbox"] or _MAILBOX_END.search(
            text, max(0, start - _MAX_MAILBOX_LENGTH), start
        ):
            yield *match.span(), "@"


def spelled_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace obfuscations such as "[at]", "(.)" and " dot " with the corresponding symbols."""
    return (
        (*match.span(), _SYMBOL_REPLACEMENTS[match.lastgroup])
        for match in _OBFUSCATED_SYMBOL_PATTERN.finditer(text)
    )
