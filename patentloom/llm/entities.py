"""Detection of personally identifiable information (PII) and credentials in text."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

from patentloom.llm.person_names import NAME_PREFILTER_PATTERN, Lexicon, find_names

# Entity kinds whose separators are only formatting and are stripped during normalization.
SPACED_KINDS = ("card", "iban", "phone", "ssn")

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CREDENTIAL = r"""\w{0,40}?(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?"""
_ENTITY_PATTERNS = (
    r"(?P<email>\w[\w.%+-]{0,255}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
    _CREDENTIAL
    + r"""(?: ?= ?["']?|: ?["']|: ?(?=[^\s\d]{0,64}\d))(?P<secret>[^\s"']{5,}[A-Za-z0-9])""",
    r"(?:AKIA|ASIA)(?P<secret>[A-Z0-9]{16})",
    r"(?:gh[oprsu]_|sk-|sk_live_|xox[abprs]-|AIza|Bearer )(?P<secret>[A-Za-z0-9_.-]{19,}[A-Za-z0-9])",
    r"(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)",
    rf"(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})",
    r"(?P<ipv6>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})",
    r"(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    r"(?P<ssn>\d{3}-\d\d-\d{4})",
    r"(?:\+\d{1,3}[ .-]?)?(?P<phone>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})",
    r"\+\d{1,3}[ .-](?P<phone>(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4})",
    r"\+\d(?P<phone>\d{8,14})",
)
_ENTITY_REGEX = regex.compile(
    r"(?<!\w|\d\.)(?:" + "|".join(_ENTITY_PATTERNS) + r")(?!\w|\.\d)"
)

# Matches every text that contains an entity. Uses only basic syntax, so it is portable across regex engines.
ENTITY_PREFILTER_PATTERN = rf"""\p{{Nd}}|[@=_]|: ?["']|:[:a-fA-F]|AKIA|ASIA|AIza|sk-|xox|Bearer|{NAME_PREFILTER_PATTERN}"""


class Mention(NamedTuple):
    """An entity spanning characters ``start`` to ``end``. Mentions of the same entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalize_entity(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an entity, or None if it fails validation."""
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    if kind not in SPACED_KINDS:
        return raw_value.lower() if kind == "email" else raw_value
    value = "".join(filter(str.isalnum, raw_value))
    is_plausible = (
        len(value) >= 7
        and (kind != "card" or len(value) == 16 or luhn_remainder(value) == 0)
        and (kind != "iban" or iban_remainder(value) == 1)
    )
    return value if is_plausible else None


def find_mentions(text: str, lexicon: Lexicon | None = None) -> Iterator[Mention]:
    """Yield entity mentions from left to right, resolving overlaps by earliest start and then longest span."""
    names = find_names(text, lexicon or Lexicon())
    candidates = [
        Mention(start, end, kind, text[start:end].lower()) for start, end, kind in names
    ]
    for match in _ENTITY_REGEX.finditer(text):
        if value := _normalize_entity(kind := match.lastgroup, match[kind]):
            candidates.append(Mention(*match.span(kind), kind, value))
    last_end = 0
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if mention.start >= last_end:
            last_end = mention.end
            yield mention
