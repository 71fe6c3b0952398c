"""Format-preserving pseudonyms for personal data and secrets in texts.

Every value found is validated (checksums, number ranges, calendar), read as
a number within the set of all values of its format, and replaced by a keyed
permutation of that set: a card number becomes another valid card number, a
date another date. The permutation depends on the key, the kind and the
value alone, so equal values get equal pseudonyms in every document and
different values never get the same one.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import ipaddress
import math
import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, FROM_TWO = string.digits, "23456789"

# What to look for; each group's name is the kind, and national numbers are phones. Separators stay where they are.
_PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+)
    |(?P<key>\bAKIA[0-9A-Z]{16}\b)
    |(?P<secret>(?i:\b(?:password|passwd|pwd|token|secret|api[_-]?key)["']?\s{0,20}[=:]\s{0,20}["']?)[\w./+-]{8,})
    |(?P<iban>\b[A-Z]{2}\d{2}(?:\ ?[0-9A-Z]{4}){2,7}(?:\ ?[0-9A-Z]{1,3})?\b)
    |(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))
    |(?P<ipv6>(?<![\w:.])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:]))
    |(?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]))
    |(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<national>(?<![\w+])(?<!\d[.,/-])(?:
        0[1-9](?:[ .-]?\d\d){4}
        |\(?0[1-9]\d{1,3}\)?\ ?[/-]?\ ?(?:\d{5,8}(?:-\d{1,4})?|\d{3,4}[ -]\d{3,5}|\d{2,3}(?:\ \d\d){2,3})
        |[6-9]\d\d(?:[ -]\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2}
        |(?i:(?:tel|tel[eé]fono|tfno|m[oó]vil|phone)[\s.:]{1,3})[6-9]\d{8})(?![\w-]))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))
    |(?P<phone>(?<![\w+])\+\d{1,3}[ .-]\d(?:[ .-]\d\d){4}(?![\w-])|(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?(?:[ .-]\d{2,8}){1,4}(?![\w-])|(?<![\w+])\+\d{8,15}(?!\w))""".replace("[ .-]", r"[\ .-]").replace("[ -]", r"[\ -]"),
    re.VERBOSE,
)
_HINT = re.compile(r"[0-9]+|@|AKIA|:[0-9a-fA-F]{0,4}:|(?i:pass?w|token|secret|api[_-]?key)")
_SPACE = re.compile(r"\s")
REACH = 160  # how far from the first such hint in it a value may begin, or its last space stand
_SECRET_VALUE = re.compile(r"[\w./+-]{8,}$")


def _walk(value: int, size: int, key: bytes, kind: str, sign: int) -> int:
    """A keyed permutation of 0 to ``size`` - 1 (``sign`` 1) or its inverse (-1): a Feistel network on two factors, walked until it lands inside."""
    right_size = math.isqrt(size - 1) + 1
    left_size = -(-size // right_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(ROUNDS)[::sign]:
            known, most = (right, left_size) if turn % 2 == 0 else (left, right_size)
            digest = hashlib.blake2b(f"{kind}|{size}|{turn}|{known}".encode(), key=key, digest_size=32).digest()
            draw = sign * int.from_bytes(digest + digest[: max(0, most.bit_length() // 8 - 24)], "big")
            if turn % 2 == 0:
                left = (left + draw) % left_size
            else:
                right = (right + draw) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 to ``size`` - 1 that leaves no value where it is: one step on a circle of all values in secret order."""
    return value if size < 2 else _walk((_walk(value, size, key, kind, 1) + 1) % size, size, key, kind, -1)


def _spelled(chars: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """``chars`` permuted among all strings with these alphabets, one for each place."""
    value = 0
    for c, letters in zip(chars, alphabets):
        value = value * len(letters) + letters.index(c)
    value = permute(value, math.prod(map(len, alphabets)), key, kind)
    out = []
    for letters in reversed(alphabets):
        value, at = divmod(value, len(letters))
        out.append(letters[at])
    return "".join(reversed(out))


@functools.cache
def _alphabet(char: str) -> str:
    """Characters that may stand for ``char``: ASCII ones of its kind, or those of its script near it; a sign stands for itself."""
    for letters in (DIGITS, string.ascii_lowercase, string.ascii_uppercase):
        if char in letters:
            return letters
    kind, first = unicodedata.category(char), ord(char) & -64
    return "".join(c for c in map(chr, range(first, first + 64)) if unicodedata.category(c) == kind) if kind[0] in "LN" else char


def _classes(text: str) -> list[str]:
    return [_alphabet(c) for c in text]


def _refill(found: str, digits: str) -> str:
    """``found`` with its digits replaced in turn by ``digits``."""
    rest = iter(digits)
    return "".join(next(rest) if c in DIGITS else c for c in found)


def _luhn(digits: str) -> int:
    """The sum that is divisible by ten for a valid card number."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if _luhn(digits) % 10 or len(set(digits)) == 1:
        return None
    body = digits[0] + _spelled(digits[1:-1], [DIGITS] * (len(digits) - 2), key, "card")
    return _refill(found, body + str(-_luhn(body + "0") % 10))


# Characters of an account number, by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _iban(found: str, key: bytes) -> str | None:
    """The pseudonym of the account number that ``found`` begins with; words after it are left out."""
    length = _IBAN_LENGTHS.get(found[:2])
    if length:
        ends = [i for i, c in enumerate(found, 1) if c != " "]
        if len(ends) < length or found[ends[length - 1] :][:1].isalnum():
            return None
        found = found[: ends[length - 1]]
    plain = found.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != int(check):
        return None
    new = _spelled(account, _classes(account), key, "iban")
    rest = iter(f"{country}{_iban_check(country, new):02d}{new}")
    return "".join(c if c == " " else next(rest) for c in found)


def _ip(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255 or parts[0] in (0, 127, 255):
        return None
    free = 256 * 256 * 256
    first = [n for n in range(1, 255) if n != 127]
    value = first.index(parts[0]) * free + parts[1] * 65536 + parts[2] * 256 + parts[3]
    head, rest = divmod(permute(value, len(first) * free, key, "ip"), free)
    return f"{first[head]}.{rest >> 16}.{rest >> 8 & 255}.{rest & 255}"


def _ipv6(found: str, key: bytes) -> str | None:
    """Another address of the same kind; loopback and unspecified addresses name nobody."""
    try:
        value = int(ipaddress.IPv6Address(found))
    except ValueError:
        return None
    if value < 1 << 16 or not any(c in DIGITS for c in found):
        return None
    kept = 125 if value >> 125 == 1 else 112  # all public addresses begin with the bits 001
    return str(ipaddress.IPv6Address(value >> kept << kept | permute(value & ((1 << kept) - 1), 1 << kept, key, "ipv6")))


_FIRST_DAY, _DAYS = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days


def _date(found: str, key: bytes) -> str | None:
    style = "%Y-%m-%d" if found[4] == "-" else f"%d{found[2]}%m{found[2]}%Y"
    try:
        day = (dt.datetime.strptime(found, style).date() - _FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    return (_FIRST_DAY + dt.timedelta(permute(day, _DAYS, key, "date"))).strftime(style)


def _ssn(found: str, key: bytes) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    areas = [n for n in range(1, 900) if n != 666]
    value = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial_at = divmod(permute(value, len(areas) * 99 * 9999, key, "ssn"), 9999)
    area_at, group_at = divmod(value, 99)
    return f"{areas[area_at]:03d}-{group_at + 1:02d}-{serial_at + 1:04d}"


def _phone(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    country = re.match(r"\+(1|\d{1,3}(?=\D)|\d\d)", found)
    kept = len(country[1]) if country else 0
    own = digits[kept:]
    if not 7 <= len(own) <= 12 or not 8 <= len(digits) + (not country) * 2 <= 15:
        return None
    alphabets = [DIGITS] * len(own)
    if len(own) == 10 and own[0] in FROM_TWO and own[3] in FROM_TWO:  # area code and exchange start with 2 to 9
        alphabets[0] = alphabets[3] = FROM_TWO
    elif not country:
        return None
    return _refill(found, digits[:kept] + _spelled(own, alphabets, key, "phone"))


def _national(found: str, key: bytes) -> str | None:
    """Numbers as dialled within Germany, France, Britain (leading zero) and Spain (nine digits, mobile or fixed)."""
    digits = re.sub(r"\D", "", found)
    if not digits.isascii() or (found.isdigit() and len(digits) < 9):  # the latter may be a date
        return None
    first = ["0", "123456789"] if digits[0] == "0" else ["67" if digits[0] in "67" else "89"]
    return _refill(found, _spelled(digits, first + [DIGITS] * (len(digits) - len(first)), key, "phone"))


def _email(found: str, key: bytes) -> str:
    name, _, host = found.partition("@")
    return f"{_spelled(name, _classes(name), key, 'email')}@{host}"


def _secret(found: str, key: bytes) -> str | None:
    value = _SECRET_VALUE.search(found)[0]
    if not any(c in DIGITS for c in value):  # prose such as "password: required"
        return None
    return found[: -len(value)] + _spelled(value, _classes(value), key, "secret")


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "key": lambda found, key: "AKIA" + _spelled(found[4:], [DIGITS + string.ascii_uppercase] * 16, key, "key"),
    "secret": _secret, "iban": _iban, "ip": _ip, "ipv6": _ipv6, "date": _date, "ssn": _ssn, "phone": _phone, "national": _national, "card": _card,
}


def _matches(text: str, key: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and pseudonym of each valid value, in order.

    Every value holds a digit, an at sign or a known prefix near its start, so
    the full pattern only runs around these.
    """
    done = 0
    hint = _HINT.search(text)
    while hint:
        at = max(done, hint.start() - REACH)
        if at > done and (gap := _SPACE.search(text, at, hint.start())):
            at = gap.end()
        gap = _SPACE.search(text, min(hint.end() + REACH, len(text)))
        end = gap.start() if gap else len(text)
        while (m := _PATTERN.search(text, at, end)) and m.start() <= hint.end():
            new = _REPLACE[m.lastgroup](m[0], key)
            if new is not None:
                done = m.start() + len(new) if m.lastgroup == "iban" else m.end()
                yield m.start(), done, "phone" if m.lastgroup == "national" else m.lastgroup, new
                break
            at = m.start() + 1
            while at < m.end() and text[at - 1].isalnum() and text[at].isalnum():
                at += 1
        hint = _HINT.search(text, max(done, hint.end()))


def secret_key() -> bytes:
    """The key in the environment variable PSEUDONYM_KEY, or a new random one, under which values stay linked within one run only."""
    return os.environ.get("PSEUDONYM_KEY", "").encode()[:64] or os.urandom(32)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[dict]]:
    """``text`` with pseudonyms, and the spans (start and end in the new text, kind) that were replaced."""
    out, spans, done, length = [], [], 0, 0
    for start, end, kind, new in _matches(text, key):
        out += [text[done:start], new]
        length += start - done
        spans.append({"start": length, "end": length + len(new), "kind": kind})
        length += len(new)
        done = end
    return "".join([*out, text[done:]]) if spans else text, spans


def pseudonym_column(key: bytes, text: str = "text") -> Column:
    """A struct of ``text`` with pseudonyms and the array ``spans`` of what was replaced.

    A null text stays null with no spans. ``key`` (1 to 64 bytes) must stay
    secret and the same for all data whose values are to stay linked.
    """
    kind = pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))])

    @F.arrow_udf("text string, spans array<struct<start: int, end: int, kind: string>>")
    def replaced(texts: pa.Array) -> pa.Array:
        found = [(None, []) if (t := x.as_py()) is None else pseudonymise(t, key) for x in texts]
        return pa.array([{"text": t, "spans": s} for t, s in found], kind)

    return replaced(F.col(text))
