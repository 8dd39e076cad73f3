"""Personal data replaced by keyed surrogates of the same kind, script and format.

A value is read as a number: each sign is a digit of it, drawn from the alphabet of its own kind
(digits, vowels or consonants of one script).  A keyed permutation without fixed points turns that
number into another one of the same range.  So equal values always get equal surrogates, in every
document and every run with the same key, two different values never share one, and no value stays
as it was.  Signs outside the alphabets (dots, brackets, blanks) and upper case keep their places.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from functools import lru_cache
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIGITS, HEX = "0123456789", "0123456789abcdef"
#: Vowels and consonants of each script; a letter is replaced by one of its own row.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "àâäáãåæèéêëìíîïòóôöõøœùúûü", "çñßðþšžčćłńř",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщьъ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
TITLE = (
    r"(?:Mrs|Mr|Ms|Miss|Mx|Sir|Madam|Doctor|Professor|Prof|Dra|Dr|Herrn|Herr|Frau|Señorita|Señora|Señor|Srta|Sra|Sr|Doña"
    r"|Madame|Mademoiselle|Monsieur|Mme|Mlle|M(?=\. )|Г-н|Г-жа)"
)
NAME = r"(?:[OD]['’])?[^\W\d_a-zß-öø-ÿа-я]\w{1,30}(?:-[^\W\d_a-zß-öø-ÿа-я]\w{1,30})*"
KINDS = {
    "email": r"[\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    # The value runs to its closing quote, or else to white space; signs that end a sentence or a list are left out.
    "secret": r"(?i:(?P<password>password|passwd)|token|secret|api_?key|access_?key)[\"']?\s{0,3}[:=]\s{0,3}"
    r"(?=(?P<quote>[\"'])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)|[\"']?(?P<bare>(?:(?![\"'](?:[\s,;:)\]}>]|$))\S)+))",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    # International with + or 00; then national: (202) 555-0143, 202-555-0143, 01 23 45 67 89, 030 1234567.
    "phone": r"(?<![\w+])(?:(?:\+|00(?=[1-9]))\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
    r"|\(\d{2,5}\)[ .-]?\d{3,4}(?:[ .-]?\d{2,4}){1,2}|(?<![.-])[2-9]\d\d(?P<sign>[ .-])\d{3}(?P=sign)\d{4}"
    r"|(?<![.-])0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}"
    r"|(?<![.-])(?:0[1-9]\d{1,3}|\(0\d{2,4}\))(?: ?[/-] ?| )(?:\d{3,9}(?:[ -]\d{1,5}){0,3}|\d\d(?: \d\d){2,4})|(?<![.-])0[1-9]\d{8,9})(?!\w|[.-]\d)",
    "card": r"(?<![\w.-])[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?!\d)",
    "person": rf"(?<!\w)(?P<title>{TITLE}(?:\.? {TITLE}(?!\w))*)\.? (?P<name>{NAME}(?: (?:[^\W\d_a-zß-öø-ÿа-я]\. )?{NAME}){{0,2}})",
}
SHORTEST_TOKEN = 12  # a shorter value counts as a secret only after a word for password
BLOCK = 64  # signs of a secret that are replaced together
FEMININE = {"Mrs", "Ms", "Miss", "Madam", "Dra", "Frau", "Señorita", "Señora", "Srta", "Sra", "Doña", "Madame", "Mademoiselle", "Mme", "Mlle", "Г-жа"}


class Surrogates:
    """Replacements under one key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()
        self.patterns = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
        self.replacement = lru_cache(1 << 16)(self.replacement)

    def _mixed(self, value: int, size: int, tweak: bytes, rounds: range) -> int:
        """A balanced Feistel network over the smallest even number of bits, walked until within range."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1
        forward = rounds.step > 0
        while True:
            left, right = value >> half, value & mask
            for i in rounds:
                seen = right if forward else left
                told = hashlib.blake2b(tweak + bytes([i]) + seen.to_bytes(half // 8 + 1, "big"), key=self.key, digest_size=min(64, half // 8 + 1))
                noise = int.from_bytes(told.digest(), "big") & mask
                left, right = (right, left ^ noise) if forward else (right ^ noise, left)
            value = left << half | right
            if value < size:
                return value

    def permuted(self, value: int, size: int, tweak: bytes) -> int:
        """Another number below ``size``: a keyed step along a keyed order of all of them."""
        if size < 2:
            return value
        step = 1 + int.from_bytes(hashlib.blake2b(tweak, key=self.key, digest_size=16).digest(), "big") % (size - 1)
        return self._mixed((self._mixed(value, size, tweak, range(8)) + step) % size, size, tweak, range(7, -1, -1))

    def spelled(self, text: str, kind: str, alphabets: tuple[str, ...] = (DIGITS, *LETTERS)) -> str:
        """A text with each sign replaced by one of its own alphabet; case and other signs stay."""
        rows = [next((a for a in alphabets if c in a), "") for c in (x.lower() if len(x.lower()) == 1 else x for x in text)]
        value, size = 0, prod(len(a) for a in rows if a)
        for c, row in zip(text, rows, strict=True):
            if row:
                value = value * len(row) + row.index(c.lower())
        shape = ",".join(str(alphabets.index(a)) if a else c for a, c in zip(rows, text, strict=True))
        value, signs = self.permuted(value, size, f"{kind}:{shape}".encode("utf-8", "replace")), []
        for c, row in zip(reversed(text), reversed(rows), strict=True):
            if row:
                value, i = divmod(value, len(row))
                c = row[i].upper() if c != c.lower() and len(row[i].upper()) == 1 else row[i]
            signs.append(c)
        return "".join(reversed(signs))

    def replacement(self, kind: str, value: str) -> str:
        """The surrogate of one value.  Addresses, card and phone numbers stay valid ones of their format."""
        if kind == "ip":
            return str(ipaddress.IPv4Address(self.permuted(int(ipaddress.IPv4Address(value)), 1 << 32, b"ip")))
        if kind == "email":
            name, _, top = value.rpartition(".")
            return f"{self.spelled(name, kind)}.{top}"
        digits = re.sub(r"\D", "", value)
        if kind == "card":
            body = digits[0] + self.spelled(digits[1:-1], kind)
            return formatted(value, body + next(d for d in DIGITS if luhn(body + d)))
        if kind == "phone":
            code = re.match(r"\+(\d+)(?=\D)|\+(\d)|00\d{1,3}(?=\D)|00\d", value)
            lead = len(code[0].lstrip("+")) if code else 1
            return formatted(value, digits[:lead] + self.spelled(digits[lead:], kind))
        return self.spelled(value, kind)

    def secret(self, value: str) -> str:
        """The surrogate of a secret of any length, block by block; each block depends on all before it."""
        alphabets = (HEX,) if re.fullmatch(r"(?i)[\da-f]+", value) else (DIGITS, *LETTERS)
        parts, before, kind = [], hashlib.blake2b(digest_size=16), "secret"
        for i in range(0, len(value), BLOCK):
            block = value[i : i + BLOCK]
            parts.append(self.spelled(block, kind, alphabets))
            before.update(block.encode("utf-8", "replace"))
            kind = f"secret {before.hexdigest()}"
        return "".join(parts)

    def person(self, title: str, name: str) -> dict[str, str]:
        """For each word of a name one of the same script; the last letter of a first name, which often tells the gender, stays."""
        kind = "masculine" if FEMININE.isdisjoint(re.split(r"\W*\s", title)) else "feminine"
        first, *rest = name.split(" ")
        new = self.replacement(kind, first[:-1]) + first[-1] if rest else self.replacement("surname", first)
        return {x: self.replacement("surname", x) for x in rest} | {first: new}

    def people(self, text: str) -> list[tuple[int, int, str, str]]:
        """Every mention, titled or not, of a name that has a title somewhere in the text."""
        words: dict[str, str] = {}
        for m in self.patterns["person"].finditer(text):
            for word, new in self.person(m["title"], m["name"]).items():
                words.setdefault(word, new)
        words |= {x.upper(): new.upper() for x, new in words.items() if x.upper() not in words}
        found, last = [], None
        for m in re.finditer(r"\w+(?:['’-]\w+)*\.?", text) if words else ():
            word = next((x for x in (m[0], m[0].rstrip("."), *re.split(r"(?<=\w\w)['’-]", m[0])[:1]) if x in words), None)
            if word:
                start, end = m.start(), m.start() + len(word)
                if last is not None and text[last:start] == " ":  # words of one name count once
                    start, before = found[-1][0], found.pop()[3]
                    found.append((start, end, "person", f"{before} {words[word]}"))
                else:
                    found.append((start, end, "person", words[word]))
                last = end
        return found

    def rewritten(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with every detected value replaced, and how many of each kind there were."""
        found = self.people(text)
        present = {"email": "@" in text, "ip": "." in text, "secret": "=" in text or ":" in text, "person": False}
        for kind, pattern in self.patterns.items():
            for m in pattern.finditer(text) if present.get(kind, True) else ():
                if kind == "secret":
                    start, end = m.span("quoted" if m["quoted"] else "bare")
                    value = text[start:end] if m["quoted"] else text[start:end].rstrip(".,;:!?)]}>")
                    if value and (m["password"] or len(value) >= SHORTEST_TOKEN):
                        found.append((start, start + len(value), kind, self.secret(value)))
                elif kind != "card" or luhn(re.sub(r"\D", "", m[0])):
                    found.append((*m.span(), kind, self.replacement(kind, m[0])))
        parts, done, counts = [], 0, {}
        for start, end, kind, new in sorted(found, key=lambda x: (x[0], -x[1])):
            if start >= done:
                parts += [text[done:start], new]
                done, counts[kind] = end, counts.get(kind, 0) + 1
        return "".join([*parts, text[done:]]), counts


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def formatted(like: str, digits: str) -> str:
    """The digits set with the signs that ``like`` has between its own."""
    own = iter(digits)
    return "".join(next(own) if c.isdecimal() else c for c in like)


def replace_personal_data(docs: DataFrame, key: str, output: str = "personal") -> DataFrame:
    """Replace personal data in ``text`` and add ``output``: how many values of each kind were replaced.

    A person's name is known by a title before it, and then replaced wherever the text repeats it; names that
    never have a title stay.  Keep the key secret: whoever holds it can undo the replacement.  Texts without personal data, null
    and empty ones stay as they are.
    """

    @F.pandas_udf("struct<text: string, found: map<string, int>>")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        made = Surrogates(key)
        rows = [(None, {}) if t is None else made.rewritten(t) for t in texts]
        return pd.DataFrame(rows, columns=["text", "found"])

    return docs.withColumn(output, rewrite("text")).withColumns({"text": F.col(output)["text"], output: F.col(output)["found"]})


#: The setting that holds the key; Spark masks settings with "secret" in their name in its event log and in ``SET``.
KEY_SETTING = "turnout.surrogate.secret"


def session_key(spark: SparkSession) -> str:
    """The key set as ``turnout.surrogate.secret``; without it, a new one for this session.

    With a new key surrogates agree within the session only, and nobody can undo them later.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key
