"""Regex-based PII detection, plus weak labelling and data augmentation to train a tagger that generalizes beyond it."""

import re
from collections.abc import Sequence
from random import Random

import regex

from tallyhouse.llm.span_tagger import Span

BASE_KINDS = ("email", "ip", "card", "phone")

# If a pattern begins with a run of characters, a match can only start at the beginning of that run or at the end of
# the previous match. Anchoring it there keeps the search linear on long runs.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_SECRET = re.compile(r"\b(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,64}\b")
_NAME_PREFIX = re.compile(r"\w{0,32}\Z")

# Alternative formats for each kind, as regex (pattern, replacement) pairs.
_FORMAT_VARIANTS = {
    "email": [
        ("@", " [at] "),
        ("@", "(at)"),
        (r"\.?[0-9]+", ""),
        (r"@[^.]+\.(?=.*\.)", "@"),
        (r"\.\w+$", ".org"),
    ],
    "phone": [
        (r"^\+[0-9]{1,3} ", ""),
        (r"^\+[0-9]{1,3} \(([0-9]+)\) ", r"\1-"),
        (r"[()]", ""),
        (r"[() -]+", " "),
    ],
    "card": [
        (r"([0-9]{4})[ -]?(?=[0-9])", r"\1 "),
        (r"([0-9]{4})[ -]?(?=[0-9])", r"\1-"),
    ],
}
# Number formats used as negative examples: counts, years, dates, times, prices, percentages and versions.
_NON_PII_FORMATS = """
    # ## ### #### ##### (####) ####-#### ####-##-## ##/##/#### ##.##.#### ##:## ##:##:## $##.## #,###.## ##% #.# #.##.#
""".split()


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind's pattern that pass validation, ordered by kind and start."""
    return [
        span
        for span in _find_pattern_matches(text)
        if _is_valid(span.kind, text[span.start : span.end])
    ]


def generate_weak_labels(text: str) -> list[Span]:
    """Return sorted, non-overlapping training labels, using looser rules than ``find_base_spans``.

    Any 16-digit number counts as a card even if it fails the Luhn check, emails are extended to include leading
    non-ASCII letters in the local part, and long hexadecimal strings are labelled ``secret``.
    """
    spans = (
        [Span("secret", *match.span()) for match in _SECRET.finditer(text)]
        if _has_digit(text)
        else []
    )
    for kind, start, end in _find_pattern_matches(text):
        if kind == "email":
            spans.append(
                Span(
                    kind,
                    _NAME_PREFIX.search(text, max(start - 32, 0), start).start(),
                    end,
                )
            )
        elif _is_valid(kind, text[start:end]) or (
            kind == "card" and len(_digits(text[start:end])) == 16
        ):
            spans.append(Span(kind, start, end))
    disjoint_spans = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if not disjoint_spans or span.start >= disjoint_spans[-1].end:
            disjoint_spans.append(span)
    return disjoint_spans


def augment_example(
    text: str, spans: Sequence[Span], rng: Random
) -> tuple[str, list[Span]]:
    """Randomly reformat spans and insert non-PII numbers between words. ``spans`` must be sorted by start."""
    output, augmented_spans, cursor = "", [], 0
    for kind, start, end in spans:
        output = output + _insert_non_pii_number(text[cursor:start], rng)
        value = text[start:end]
        cursor = end
        if kind in _FORMAT_VARIANTS and rng.random() < 0.6:
            value = re.sub(*rng.choice(_FORMAT_VARIANTS[kind]), value) or value
        augmented_spans.append(Span(kind, len(output), len(output) + len(value)))
        output += value
    return output + _insert_non_pii_number(text[cursor:], rng), augmented_spans


def _insert_non_pii_number(text: str, rng: Random) -> str:
    words = text.split(" ")
    if len(words) > 3 and rng.random() < 0.25:
        words.insert(
            rng.randrange(2, len(words) - 1),
            rng.choice(_NON_PII_FORMATS).replace("#", "0"),
        )
    return " ".join(words)


def _find_pattern_matches(text: str) -> list[Span]:
    has_digit = _has_digit(text)
    can_match = {
        "email": "@" in text,
        "ip": has_digit,
        "card": has_digit,
        "phone": has_digit and "+" in text,
    }
    kinds = filter(can_match.get, BASE_KINDS)
    return [
        Span(kind, *match.span())
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
    ]


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid(kind: str, value: str) -> bool:
    match kind:
        case "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits := _digits(value)) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(_digits(value)) <= 15
    return True


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
