"""Rule-based PII detection using regular expressions and validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labelled range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start and then ``PII_KINDS`` order.

    An IP address has four octets of at most 255, a card number 14 to 19 digits that pass the Luhn check, and
    a phone number a plus sign and 10 to 15 digits. An invalid match is not retried in a shorter form.
    """
    spans = [Span("email", start, end) for start, end in _find_emails(text)]
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets. Scanning backwards from each domain takes linear time even for very long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        local_part = _LOCAL_PART.match(text[search_start : domain.start()][::-1])
        if local_part:
            yield domain.start() - local_part.end(), domain.end()
        search_start = domain.end() if local_part else domain.start()


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= sum(map(text.count, "0123456789")) <= 15
