"""Find PII spans in a single text: high-confidence matches from strict rules, and candidates with classifier features.

Offsets are in code points, with an exclusive end. Every pattern runs in linear time.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
# A text that does not match this prefilter cannot match any of the patterns below.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| dot "

LOCAL_PART = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(LOCAL_PART + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AFTER_BREAK = re.compile(f"(?<!{LOCAL_PART}){EMAIL.pattern}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?i)(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{AT}[\w-]{{1,63}}+(?:{DOT}[\w-]{{1,63}}+){{1,4}}+))"
    ),
    "ip": re.compile(
        r"(?i)(?<![0-9a-f])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3}|(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})\b)"
    ),
    "iban": re.compile(
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    ),
    "secret": re.compile(
        r"(?<![A-Za-z0-9_+/-])((?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2})"
    ),
}
NUMBER = re.compile(r"\+?(?:\([0-9]++\)|[0-9]++)")
DIGIT_COUNT_RANGES = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
MAX_NUMBER_GROUPS = 6

# Context keywords that suggest each PII kind, and negative keywords that suggest a false positive.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "server", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "apikey"),
}
NEGATIVE_KEYWORDS = (
    "version",
    "order",
    "invoice",
    "isbn",
    "commit",
    "sha",
    "checksum",
    "serial",
    "total",
    "price",
    "id",
)
CONTEXT_CHARS = 32
KNOWN_FORMATS = {
    "email": re.compile(
        r"(?i).*(?:@|[\[(]at[\])]| dot ).*(?<![a-z])(?:[a-z]{2}|com|org|net|edu|gov|info)"
    ),
    "card": re.compile(r"[0-9]+|[0-9]{4}([ -])[0-9]{4,6}(?:\1[0-9]{3,5}){1,3}"),
    "phone": re.compile(
        r"\+.*|(?:1[ .-])?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|\(?0[1-9].{7,}"
    ),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "secret": re.compile(r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-).*"),
}
DATE = re.compile(
    r"(?:19|20)[0-9]{2}[ .-][01][0-9][ .-][0-3][0-9]|[0-3][0-9][.-][01][0-9][.-](?:19|20)[0-9]{2}"
)

TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-4])\.[0-5][0-9]"
# Matches time ranges such as opening hours, year ranges, and decimal amounts.
QUANTITY = re.compile(
    rf"{TIME_OF_DAY}(?:[ -]{TIME_OF_DAY})+|(?:19|20)[0-9]{{2}}-(?:19|20)[0-9]{{2}}|(?:[0-9]++\.[0-9]++ ?)++"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern that pass validation."""
    spans, end = [], 0
    while "@" in text and (
        match := EMAIL.match(text, end) or EMAIL_AFTER_BREAK.search(text, end)
    ):
        spans.append(Span("email", match.start(), end := match.end()))
    rules = (
        ("ip", IP, lambda value: all(_is_octet(part) for part in value.split("."))),
        (
            "card",
            CARD,
            lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
            and passes_luhn(digits),
        ),
        ("phone", PHONE, lambda value: 8 <= len(_extract_digits(value)) <= 15),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every candidate PII span, including overlapping spans and false positives."""
    for kind, pattern in CANDIDATE_PATTERNS.items():
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    digit_groups, previous_end = [], 0
    for match in NUMBER.finditer(text):
        if (
            match.start() - previous_end > 1
            or text[previous_end : match.start()] not in " .-"
        ):
            digit_groups = []
        digit_groups = [
            *digit_groups[1 - MAX_NUMBER_GROUPS :],
            (match.start(), len(match[0].strip("+()"))),
        ]
        previous_end, num_digits = match.end(), 0
        for start, group_length in reversed(digit_groups):
            num_digits += group_length
            yield from (
                Span(kind, start, previous_end)
                for kind, sizes in DIGIT_COUNT_RANGES.items()
                if num_digits in sizes
            )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the span's format and surrounding context."""
    kind = span.kind
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    context_words = set(re.findall(r"[^\W\d_]+", before.lower()))
    known_format = KNOWN_FORMATS.get(kind)
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        len(value),
        len(_extract_digits(value)),
        sum(map(str.isalpha, value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        len(set(value) & set(" .-")),
        *(char in value for char in "+(. "),
        _entropy(value),
        _has_valid_content(kind, value),
        bool(known_format and known_format.fullmatch(value)),
        bool(DATE.search(value) or QUANTITY.fullmatch(value)),
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(re.search(r"[0-9][.:-]$|[0-9)]\)? ?\(?$|\+$", before[-3:])),
        bool(re.match(r"[ .:-][0-9]", after)),
        bool(re.search(r"""[=:]\s*["']?$""", before)),
        not context_words.isdisjoint(CONTEXT_KEYWORDS[kind]),
        not context_words.isdisjoint(NEGATIVE_KEYWORDS),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _has_valid_content(kind: str, value: str) -> bool:
    if kind == "card":
        return passes_luhn(_extract_digits(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    try:
        return kind == "ip" and not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


def _is_octet(part: str) -> bool:
    return (
        len(significant_digits := part.lstrip("0")) <= 3
        and int(significant_digits or 0) <= 255
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
