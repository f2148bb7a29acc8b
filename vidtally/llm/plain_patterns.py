"""Personal data that plain patterns find: mail and network addresses, card and phone numbers.

Every search reads a text once from start to end, also where long runs of digits or letters match nothing."""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]++")


def passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if k % 2 else d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0  # of the last address; the next one's name may start there
    sign = text.find("@")
    low = 0
    while sign >= 0:
        before = text[max(low, end):sign]
        name = len(before) - len(before.rstrip(LOCAL))
        if name and (domain := DOMAIN.match(text, sign + 1)):
            end = domain.end()
            yield sign - name, end
        low = sign + 1
        sign = text.find("@", max(low, end))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of each match, by kind and in order.  Matches of one kind never overlap."""
    phones = []
    for m in PHONE.finditer(text):
        number = m[0].rstrip(" ().-")
        if len(number) > 3 and 8 <= len(_digits(number)) <= 15:
            phones.append((m.start(), m.start() + len(number)))
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)],
        "phone": phones,
    }
