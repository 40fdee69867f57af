"""Pseudonyms for personal data that keep its format.

Card and account numbers, IBANs, phone numbers, social security numbers, IP addresses, dates and the
names in e-mail addresses are checked, turned into a number within the range of their format, and permuted
there by a keyed Feistel network.  Phone numbers are international ones with a leading ``+``, ten-digit
North American ones, and others with a leading 0 and an area code set apart.  Slashed or dotted dates are
day first, or month first where that is no date.  The pseudonym is a valid value of the same format, equal values get equal
pseudonyms in all documents however they are spaced, and who holds the key can reverse the mapping.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt, prod
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_NUMBER = re.compile(r"""
    (?<![\w.+-])(?:
      (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]|\.[0-9])
    | (?P<iso>[0-9]{4}-[0-9]{2}-[0-9]{2})(?=T[0-9]{2}|(?![\w-]))
    | (?P<day>[0-9]{2}([./])[0-9]{2}\4[0-9]{4})(?=T[0-9]{2}|(?![\w/]))
    | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])
    | (?P<phone>\+[0-9]{1,3}[ -]?(?:\([0-9]{2,4}\)[ -]?)?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,4})(?![0-9])
    | (?P<account>[0-9](?:[ -]?[0-9]){12,18})(?![\w-])
    | (?P<national>(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\)[ -]?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4})(?![\w-]|\.[0-9])
    | (?P<trunk>(?:\(0[1-9][0-9]{0,3}\)[ ]?|0[1-9][0-9]{0,3}[ /-])[0-9]{2,8}(?:[ -][0-9]{2,4}){0,3})(?![\w-]|[ .:/][0-9])
    | (?P<iban>(?=[A-Z]{2}[0-9]{2})(?:""" + "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[ ]?[A-Z0-9]){{{n - 4}}}" for n, countries in _IBAN_LENGTHS.items()) + r"""))(?![\w-])
    )""", re.VERBOSE)
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099
_ROUNDS = 8


class Permutation:
    """A keyed permutation of ``range(size)`` for any size: a Feistel network over two digits in base
    ``ceil(sqrt(size))``, applied again while the result is out of range or not allowed."""

    def __init__(self, key: bytes, use: str, size: int):
        self.size = size
        self.base = isqrt(max(size - 1, 0)) + 1
        self.key = hashlib.blake2b(f"{use}:{size}".encode(), key=key[:64], digest_size=32).digest()

    def _round(self, k: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(b"%d:%d" % (k, half), key=self.key, digest_size=16 + self.base.bit_length() // 8).digest())

    def apply(self, x: int, allowed: Callable[[int], bool] = lambda x: True) -> int:
        """The image of ``x``, an allowed number; the allowed numbers are permuted among themselves."""
        while True:
            left, right = divmod(x, self.base)
            for k in range(_ROUNDS):
                left, right = right, (left + self._round(k, right)) % self.base
            x = left * self.base + right
            if x < self.size and allowed(x):
                return x

    def invert(self, x: int, allowed: Callable[[int], bool] = lambda x: True) -> int:
        """The number whose image is ``x``."""
        while True:
            left, right = divmod(x, self.base)
            for k in reversed(range(_ROUNDS)):
                left, right = (right - self._round(k, left)) % self.base, left
            x = left * self.base + right
            if x < self.size and allowed(x):
                return x


def luhn_valid(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    return sum(map(int, digits[-1::-2])) % 10 == -sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]) % 10


def _ssn_valid(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _american(digits: str) -> bool:
    """Whether digits after the country code 1 are a North American phone number."""
    return len(digits) == 11 and digits[0] == "1" and digits[1] > "1" and digits[4] > "1"


def iban_check(country: str, account: str) -> int:
    """The check digits of an IBAN without spaces."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


class Pseudonyms:
    """Replaces personal data in texts with one key.  ``backwards`` restores the originals."""

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("a key is needed")
        permutation = lru_cache(4096)(lambda use, size: Permutation(key, use, size))
        self._move = lambda use, size, x, *allowed: getattr(permutation(use, size), "invert" if backwards else "apply")(x, *allowed)

    def _digits(self, use: str, text: str, fixed: int = 0, allowed: Callable[[str], bool] = lambda d: True) -> str:
        """Permute the digits of ``text`` after the first ``fixed``; all other characters stay."""
        digits = re.sub("[^0-9]", "", text)
        head, n = digits[:fixed], len(digits) - fixed
        new = iter(head + f"{self._move(f'{use}:{head}', 10**n, int(digits[fixed:]), lambda x: allowed(f'{head}{x:0{n}d}')):0{n}d}")
        return re.sub("[0-9]", lambda _: next(new), text)

    def _name(self, text: str, use: str = "email") -> str:
        """Permute the letters and digits of an e-mail name or account, each within its kind."""
        kinds = [(ord(first), size) for c in text for first, size in (("a", 26), ("A", 26), ("0", 10)) if 0 <= ord(c) - ord(first) < size]
        x = 0
        for c, (first, size) in zip(filter(str.isalnum, text), kinds):
            x = x * size + ord(c) - first
        x = self._move(f"{use}:{''.join(chr(first) for first, _ in kinds)}", prod(size for _, size in kinds), x)
        new = []
        for first, size in reversed(kinds):
            x, place = divmod(x, size)
            new.append(chr(first + place))
        return re.sub("[A-Za-z0-9]", lambda _: new.pop(), text)

    def _iban(self, text: str) -> str:
        """Permute the account and renew the check digits.  Wrong ones stay wrong by as much; without spaces
        such a text is taken for something else."""
        country, given, account = text[:2], int(text[2:4]), text[4:]
        wrong = given - iban_check(country, account.replace(" ", ""))
        if wrong and " " not in text:
            return text
        account = self._name(account, f"iban:{country}")
        return f"{country}{(iban_check(country, account.replace(' ', '')) + wrong) % 100:02d}{account}"

    def _date(self, text: str, *forms: str) -> str:
        """Permute a date in the first of the forms that it fits.  Days after the 12th stay so, which tells
        month-first dates from day-first ones."""
        for form in forms:
            try:
                date = dt.datetime.strptime(text, form)
            except ValueError:
                continue
            day, late = date.toordinal() - _FIRST_DAY, date.day > 12
            if not 0 <= day < _DAYS:
                return text
            new = self._move("date", _DAYS, day, lambda x: (dt.date.fromordinal(x + _FIRST_DAY).day > 12) == late)
            return dt.date.fromordinal(new + _FIRST_DAY).strftime(form)
        return text

    def _number(self, match: re.Match) -> str:
        text, kind = match[0], match.lastgroup
        if kind == "ip":
            parts = [*map(int, text.split("."))]
            if max(parts) > 255 or text != ".".join(map(str, parts)):
                return text
            return ".".join(map(str, self._move("ip", 1 << 32, int.from_bytes(bytes(parts))).to_bytes(4)))
        if kind == "iso":
            return self._date(text, "%Y-%m-%d")
        if kind == "day":
            return self._date(text, f"%d{text[2]}%m{text[2]}%Y", f"%m{text[2]}%d{text[2]}%Y")
        if kind == "iban":
            return self._iban(text)
        digits = re.sub("[^0-9]", "", text)
        if kind == "ssn":
            return self._digits("ssn", text, 0, _ssn_valid) if _ssn_valid(digits) else text
        if kind == "phone":
            country = re.match(r"\+([0-9]{1,3}?)(?=[ (-]|[0-9]{7,}$)", text)
            american = _american(digits)  # these are linked with numbers that leave out the country code
            return self._digits("phone", text, len(country[1]) if country and not american else 1,
                                lambda d: _american(d) == american) if 8 <= len(digits) <= 15 else text
        if kind == "national":
            return self._digits("phone", f"1{text}", 1, _american)[1:] if len(digits) == 10 else self._digits("phone", text, 1, _american)
        if kind == "trunk":
            return self._digits("trunk", text, 1, lambda d: d[1] != "0") if 9 <= len(digits) <= 12 else text
        card = luhn_valid(digits)  # a card stays a card, another number stays none
        return self._digits("card" if card else "account", text, 0, lambda d: luhn_valid(d) == card)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        changed = 0

        def counted(change):
            def one(match: re.Match) -> str:
                nonlocal changed
                new = change(match)
                changed += new != match[0]
                return new
            return one

        if "@" in text:
            text = _EMAIL.sub(counted(lambda m: self._name(m[0]) if re.search("[A-Za-z0-9]", m[0]) else m[0]), text)
        return _NUMBER.sub(counted(self._number), text), changed


def pseudonymize(docs: DataFrame, key: bytes, backwards: bool = False, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` and add ``n_replaced`` (a column of that name is replaced).
    A null text stays null with 0 replaced; all other columns are kept."""
    docs = docs.drop("n_replaced")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key, backwards)
        for batch in batches:
            new = [(None, 0) if t is None else names.replace(t) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([n for _, n in new], pa.int64())]
            columns[at] = pa.array([t for t, _ in new], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_replaced"])

    return docs.mapInArrow(run, docs.withColumn("n_replaced", F.lit(0).cast("long")).schema)


def pseudonymous_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with pseudonyms for personal data: ``doc_id, text, n_replaced``.

    The key comes from the setting ``spark.sparkfunnel.pseudonym.key``.  Without it the job uses a new
    random key, so values are linked within the run and cannot be restored."""
    key = spark.conf.get("spark.sparkfunnel.pseudonym.key", None) or token_hex(32)
    return pseudonymize(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), key.encode())
