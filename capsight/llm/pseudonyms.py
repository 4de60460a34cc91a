"""Replaces personal data in texts by pseudonyms of the same format.

A value found in a text is validated, read as a number among all values of its
format, and moved by a keyed Feistel permutation of that range. So a card number
becomes another valid card number, a date another date, and equal values get
equal pseudonyms in every document. Who has the key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date, timedelta
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_DAY_ONE, _DAYS = date(1900, 1, 1), 73_049  # up to 2099-12-31

#: Characters of an IBAN by country.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
#: An IBAN ends where its country says, or a following short word would be taken
#: for its last group; of other countries, the longest possible one is taken.
_IBAN = "|".join(
    [rf"(?:{'|'.join(names.split())})\d\d(?:\ ?[A-Z0-9]{{4}}){{{size // 4 - 1}}}"
     + (rf"\ ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "") + r"\b" for size, names in _IBAN_COUNTRIES.items()]
    + [r"[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?\b"])

_FOUND = re.compile(r"""
    (?P<email>(?<![A-Z0-9._%+-])[A-Z0-9._%+-]++(?=@[A-Z0-9-]++(?:\.[A-Z0-9-]+)+))
  | (?P<secret>(?:(?<=token\ =\ ")|(?<=token=")|(?<=key\ =\ ")|(?<=key=")|(?<=secret\ =\ ")
        |(?<=password\ =\ "))[A-Za-z0-9+/_-]{16,})
  | (?P<iban>\b(?=[A-Z]{2}\d\d)(?:""" + _IBAN + r"""))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)
        |(?<![\w(.-])(?:\(\d{3}\)\ ?\d{3}-|\d{3}(?P<mark>[.-])\d{3}(?P=mark))\d{4}(?![\w-]|\.\d))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))
  | (?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/-]))
  | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?!\d))
""", re.VERBOSE | re.IGNORECASE | re.ASCII)


#: Country calling codes of one and two digits; all others have three.
_CALLING_CODES = {"1", "7", *"""20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62
    63 64 65 66 81 82 84 86 90 91 92 93 94 95 98""".split()}
#: The calling code of numbers written without one, as (864) 555-0113.
_HOME = "1"


class Permutation:
    """Keyed permutations of the numbers below a size, one for each kind."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _feistel(self, x: int, size: int, kind: str, back: bool = False) -> int:
        """Halves of x in turn are moved by a keyed hash of the other half;
        results outside the range go through again."""
        left = isqrt(size - 1) + 1
        right = -(-size // left)
        while True:
            a, b = divmod(x, right)
            for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
                half = a if r % 2 else b
                seed = f"{kind}|{size}|{r}|{half}".encode()
                move = int.from_bytes(hashlib.blake2b(seed, key=self.key).digest(), "big")
                move = -move if back else move
                if r % 2:
                    b = (b + move) % right
                else:
                    a = (a + move) % left
            x = a * right + b
            if x < size:
                return x

    def move(self, x: int, size: int, kind: str, back: bool = False) -> int:
        """The next number on a keyed cycle through the whole range, so that
        no number stays itself; ``back`` gives the one before."""
        at = self._feistel(x, size, kind)
        return self._feistel((at + (-1 if back else 1)) % size, size, kind, back=True)

    def characters(self, text: str, kind: str, back: bool = False) -> str:
        """Digits stay digits and ASCII letters letters of the same case, which
        does not matter for the result; all else stays."""
        bases = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
        x, size = 0, 1
        for c, base in zip(text.lower(), bases):
            if base > 1:
                x, size = x * base + (ord(c) - (48 if base == 10 else 97)), size * base
        if size == 1:
            return text
        x, out = self.move(x, size, kind, back), []
        for c, base in zip(reversed(text), reversed(bases)):
            if base > 1:
                x, digit = divmod(x, base)
                new = chr(digit + (48 if base == 10 else 97))
                c = new.upper() if c.isupper() else new
            out.append(c)
        return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` and itself a valid card number."""
    double = [int(d) * 2 for d in digits[::-2]]
    total = sum(x - 9 * (x > 9) for x in double) + sum(int(d) for d in digits[-2::-2])
    return str(-total % 10)


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _refill(shape: str, characters: str) -> str:
    """``characters`` with the blanks and hyphens of ``shape`` put back."""
    rest = iter(characters)
    return "".join(c if c in " -" else next(rest) for c in shape)


def pseudonym(value: str, kind: str, keyed: Permutation, back: bool = False) -> str | None:
    """The value's pseudonym, or None if it is not valid for its kind."""
    plain = value.replace(" ", "").replace("-", "")
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1] or len(set(plain)) == 1:
            return None
        new = keyed.characters(plain[:-1], kind, back)
        return _refill(value, new + luhn_digit(new))
    if kind == "iban":
        plain = plain.upper()
        if not 15 <= len(plain) <= 34 or _iban_rest(plain) != 1:
            return None
        new = keyed.characters(plain[4:], kind, back)
        check = 98 - _iban_rest(plain[:2] + "00" + new)
        return _refill(value, f"{plain[:2]}{check:02d}{new}")
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        # Each part keeps its number of digits, and so the text its length.
        size = [(0, 10), (10, 90), (100, 156)]
        spans = [size[len(str(p)) - 1] for p in parts]
        if value != ".".join(map(str, parts)):
            return None
        x, total = 0, 1
        for p, (low, n) in zip(parts, spans):
            x, total = x * n + p - low, total * n
        x, out = keyed.move(x, total, kind, back), []
        for low, n in reversed(spans):
            x, part = divmod(x, n)
            out.append(str(part + low))
        return ".".join(reversed(out))
    if kind == "date":
        order = (0, 4, 5, 7, 8, 10) if value[4] == "-" else (6, 10, 3, 5, 0, 2)
        try:
            day = date(*(int(value[a:b]) for a, b in zip(order[::2], order[1::2])))
        except ValueError:
            return None
        at = (day - _DAY_ONE).days
        if not 0 <= at < _DAYS:
            return None
        new = _DAY_ONE + timedelta(days=keyed.move(at, _DAYS, kind, back))
        mark = value[2]
        return new.isoformat() if value[4] == "-" else new.strftime(f"%d{mark}%m{mark}%Y")
    if kind == "ssn":
        def valid(s: str) -> bool:
            return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"
        new = value
        while valid(value):
            new = keyed.characters(new, kind, back)
            if valid(new):
                return new
        return None
    if kind == "phone":
        digits = re.sub(r"\D", "", value)
        if not 8 <= len(digits) <= 15:
            return None
        # However a number is written, its digits after the calling code are moved
        # among the numbers of the same code and length.
        code = next((digits[:n] for n in (1, 2) if digits[:n] in _CALLING_CODES), digits[:3]) if value[0] == "+" else ""
        rest = iter(code + keyed.characters(digits[len(code):], f"{kind}{code or _HOME}", back))
        return "".join(next(rest) if c.isdigit() else c for c in value)
    return keyed.characters(value, kind, back)


def replace_personal_data(text: str, keyed: Permutation, back: bool = False) -> tuple[str, list[dict]]:
    """The text with pseudonyms, of the same length, and where they stand."""
    out, done, spans = [], 0, []
    for found in _FOUND.finditer(text):
        new = pseudonym(found[0], found.lastgroup, keyed, back)
        if new is not None:
            out += [text[done:found.start()], new]
            done = found.end()
            spans.append({"kind": found.lastgroup, "start": found.start(), "length": done - found.start()})
    return "".join(out) + text[done:] if spans else text, spans


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and a column
    ``pseudonyms`` that lists kind, start and length of each replacement (a
    column of that name is overwritten). All other columns and all characters
    around the values stay. Numbers that fail validation are left alone; a null
    text stays null with an empty list. Only ASCII letters and digits take part in
    values. The time follows the length of a text, however long it is."""
    def scan(texts: pa.Array) -> pa.Array:
        keyed = Permutation(key.encode())
        out, spans = texts.to_pylist(), [[] for _ in range(len(texts))]
        # Most texts have neither a digit nor an at sign.
        likely = pc.match_substring_regex(texts, "[0-9@]|(token|key|secret|password) ?=")
        for i in pc.indices_nonzero(pc.fill_null(likely, False)).to_pylist():
            out[i], spans[i] = replace_personal_data(out[i], keyed)
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])))],
            ["text", "pseudonyms"])

    replaced = F.arrow_udf(scan, "text string, pseudonyms array<struct<kind string, start int, length int>>")
    names = [c for c in docs.columns if c != "pseudonyms"]
    held = docs.select(*names, replaced(F.col("text")).alias("pseudonyms"))
    return held.select(*(F.col("pseudonyms.text").alias("text") if c == "text" else F.col(f"`{c}`")
                         for c in names), F.col("pseudonyms.pseudonyms").alias("pseudonyms"))
