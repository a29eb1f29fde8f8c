"""Format-preserving pseudonyms for personal data in texts.

Each value is read as a number within the set of all values of its format, and a keyed Feistel permutation of that set
gives its pseudonym: a date stays a date, a card number keeps a correct check digit. The permutation depends on the
key and the format alone, so equal values get equal pseudonyms in all documents, and nobody without the key can go back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

KEY_SETTING = "spark.shoplytics.pseudonymKey"
ROUNDS = 8
# Longer values are permuted in pieces of so many characters.
PIECE = 64
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

# Month names; a date keeps its language.
MONTHS = {
    language: names.split()
    for language, names in {
        "en": "january february march april may june july august september october november december",
        "short": "jan feb mar apr may jun jul aug sep oct nov dec",
        "de": "januar februar märz april mai juni juli august september oktober november dezember",
        "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    }.items()
}
_MONTH = "|".join(sorted({m for names in MONTHS.values() for m in names}, key=lambda m: (-len(m), m)))
_MONTH = re.sub("[äéû]", lambda m: f"[{m[0]}{m[0].upper()}]", _MONTH)
# Country calling codes; none begins another one.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Words that announce a secret. After an equals sign all values of six characters or more count; after a colon, where prose
# may follow, those with a digit.
_SECRET_LABEL = r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|credentials?|(?:api|access|auth|private|secret|client)[ _-]?(?:key|token|secret))"""
# Words that announce a number of another kind: a version, or an order, ticket or part number.
VERSION = re.compile(r"\b(?:versions?|ver|v|release|build|revision|rev|firmware)[\s.:#=]*\Z", re.IGNORECASE)
REFERENCE = re.compile(
    r"\b(?:order|invoice|ticket|case|part|item|article|serial|model|reference|ref|sku|isbn|issn)"
    r"(?:\s+(?:number|no|nr|id|code))?[\s.:#=]*\Z",
    re.IGNORECASE,
)
LABEL_LENGTH = 32

PATTERN = re.compile(
    rf"""(?<![\w.%+-])(?P<email>[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |\b(?P<access>AKIA[A-Z0-9]{{16}})\b
    |(?<![a-z0-9])(?P<secret>{_SECRET_LABEL}["']?[ ]?(?:=[ ]?["']?[^\s"'<>,;&]{{6,}}|:[ ]?["']?(?=[^\s"'<>,;&\d]*\d)[^\s"'<>,;&]{{6,}}))
    |(?=[0-9+(])(?:
        (?<![\w.-])(?P<date>\d{{4}}-\d\d-\d\d)(?![\w-])
        |(?<![\w./-])(?P<day_first>\d{{1,2}}(?P<mark>[./-])\d{{1,2}}(?P=mark)\d{{4}}|\d{{1,2}}/\d{{1,2}}/\d\d|\d\d(?P<dash>[.-])\d\d(?P=dash)\d\d)(?!\w|[./-]\d)
        |(?<![\w./-])(?P<day_month>\d{{1,2}}(?:st|nd|rd|th|er|\.)?\s(?:of\s|de\s)?(?:{_MONTH})\.?,?\s(?:del?\s)?\d{{4}})(?!\w)
        |(?<![\w.])(?P<address>\d{{1,3}}(?:\.\d{{1,3}}){{3}})(?![\w]|\.\d)
        |(?<!\w)(?P<phone>(?:\+1[ .-]?)?(?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})(?!\w)
        |(?<![\w+])(?P<abroad>(?:\+{_COUNTRY}|00{_COUNTRY}(?=[ ./(-]))(?:[ ]?\(0\))?(?:[ ./()-]{{0,2}}\d){{6,12}})(?!\w|[.-]\d)
        |(?<![\w.,:/+-])(?P<national>\(?0(?:[ ./()-]{{0,2}}\d){{8,11}})(?!\w|[.,:/-]\d)
        |(?<![\w.,:/+-])(?<!\d[ ])(?P<nine>[6-9]\d\d(?:(?:[ -]\d{{3}}){{2}}|(?:[ -]\d\d){{3}}))(?!\w|[ .,:/-]\d)
        |(?<![\w.-])(?P<card>\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}})(?![\w-])
    )
    |(?<!\w)(?=[jfmasond])(?P<month_day>(?:{_MONTH})\.?\s\d{{1,2}}(?:st|nd|rd|th)?,?\s\d{{4}})(?!\w)""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
_PHONE_PREFIX = re.compile(rf"(?:\+|00){_COUNTRY}(?:[ ]?\(0\))?|\(?0")
_NAMED_DAY = re.compile(r"(?<!\d)(\d{1,2})(?!\d)(st|nd|rd|th|er)?", re.IGNORECASE)
_NAMED_MONTH = re.compile(_MONTH, re.IGNORECASE)
# Every value that PATTERN finds has one of these characters or starts with AKIA; most texts have neither.
HINT = re.compile("[0-9@=]|AKIA|akia")
_SECRET_VALUE = re.compile(r"""[=:][ ]?["']?""")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed one-to-one mapping of the numbers below ``size`` onto themselves.

    A balanced Feistel network permutes the next power of four; results outside the range are permuted again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            message = f"{kind}:{size}:{turn}:{right}".encode()
            digest = hashlib.blake2b(message, key=key, digest_size=(half + 7) // 8 + 8).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = (left << half) | right
        if value < size:
            return value


def permute_characters(text: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """Permute the characters of ``text`` that have an alphabet; an empty one keeps a character. Case stays in place.

    Of a long text each piece is permuted by itself, in a way that depends on the piece before it.
    """
    if len(text) > PIECE:
        out, before = [], ""
        for k in range(0, len(text), PIECE):
            piece = text[k : k + PIECE]
            out.append(permute_characters(piece, alphabets[k : k + PIECE], key, f"{kind}{before}"))
            before = f" after {piece.lower()}"
        return "".join(out)
    value, size = 0, 1
    for char, alphabet in zip(text, alphabets, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(char.lower()), size * len(alphabet)
    value = permute(value, size, key, kind)
    out = []
    for char, alphabet in zip(reversed(text), reversed(alphabets), strict=True):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            char = alphabet[place].upper() if char.isupper() else alphabet[place]
        out.append(char)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    doubled = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def _by_class(text: str) -> list[str]:
    return [DIGITS if c in DIGITS else LETTERS if c.lower() in LETTERS else "" for c in text]


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return f"{permute_characters(name, _by_class(name), key, 'email ' + domain.lower())}@{domain}"


def _access(text: str, key: bytes) -> str:
    return text[:4] + permute_characters(text[4:], [DIGITS + LETTERS] * 16, key, "access").upper()


def _secret(text: str, key: bytes) -> str | None:
    """Permute letters and digits of the value, which follows its label."""
    start = _SECRET_VALUE.search(text).end()
    value = text[start:].rstrip(".:!?)]}")
    alphabets = _by_class(value)
    if not any(alphabets):
        return None
    return text[:start] + permute_characters(value, alphabets, key, "secret") + text[start + len(value) :]


def _move_date(day: dt.date, key: bytes, fits: Callable[[dt.date], bool] = lambda day: True) -> dt.date | None:
    """The pseudonym of a day among those from 1900 to 2099 that fit, as ``day`` must."""
    value = day.toordinal()
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    while True:
        value = FIRST_DAY + permute(value - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        if fits(moved := dt.date.fromordinal(value)):
            return moved


def _date(text: str, key: bytes) -> str | None:
    try:
        moved = _move_date(dt.date.fromisoformat(text), key)
    except ValueError:
        return None
    return moved and moved.isoformat()


def _day_first(text: str, key: bytes) -> str | None:
    """Numbers as day, month and year; if that is no date, as month, day and year. Two-digit years are 1950 to 2049.

    Only slashes make a month-first date of numbers like 10.20.30, which are mostly versions.
    """
    first, second, year = re.split("[./-]", text)
    short, padded = len(year) == 2, len(first) == len(second) == 2
    full = int(year) + ((2000 if int(year) < 50 else 1900) if short else 0)
    month_first = int(second) > 12
    if month_first and short and "/" not in text:
        return None
    day, month = (int(second), int(first)) if month_first else (int(first), int(second))

    def fits(moved: dt.date) -> bool:
        return (not short or 1950 <= moved.year < 2050) and (not month_first or moved.day > 12)

    try:
        moved = _move_date(dt.date(full, month, day), key, fits)
    except ValueError:
        return None
    if moved is None:
        return None
    parts = [moved.month, moved.day] if month_first else [moved.day, moved.month]
    numbers = [f"{n:02}" if padded else str(n) for n in parts]
    mark = text[len(first)]
    return mark.join([*numbers, f"{moved.year % 100:02}" if short else str(moved.year)])


def _named_date(text: str, key: bytes) -> str | None:
    """A date with the name of its month, which stays in its language."""
    name, number = _NAMED_MONTH.search(text)[0], _NAMED_DAY.search(text)
    languages = [language for language, names in MONTHS.items() if name.lower() in names]
    language = "de" if "de" in languages and f"{number[0]}." in text else languages[0]
    try:
        moved = _move_date(dt.date(int(text[-4:]), MONTHS[language].index(name.lower()) + 1, int(number[1])), key)
    except ValueError:
        return None
    if moved is None:
        return None
    month = MONTHS[language][moved.month - 1]
    month = month.upper() if name.isupper() else month.capitalize() if name[0].isupper() else month
    ending = number[2] or ""
    if ending.lower() == "er":
        ending = ending if moved.day == 1 else ""
    elif ending:
        ending = "th" if moved.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(moved.day % 10, "th")
    day = f"{moved.day:0{len(number[1])}}" if number[1][0] == "0" else str(moved.day)
    new = {number.span(): day + ending, _NAMED_MONTH.search(text).span(): month}
    out = text[:-4] + str(moved.year)
    for (begin, end), part in sorted(new.items(), reverse=True):
        out = out[:begin] + part + out[end:]
    return out


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str:
    """Permute the last ten digits, so the number is the same with and without +1."""
    start = len(text) - [k for k, c in enumerate(reversed(text)) if c.isdigit()][9] - 1
    return text[:start] + _digits(text[start:], key)


def _other_phone(text: str, key: bytes) -> str:
    """Permute what follows the country code or the leading zero, so the number is the same with either."""
    prefix = _PHONE_PREFIX.match(text)
    start = prefix.end() if prefix else 0
    return text[:start] + _digits(text[start:], key)


def _digits(text: str, key: bytes) -> str:
    return permute_characters(text, [DIGITS if c.isdigit() else "" for c in text], key, "phone")


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    moved = permute_characters(digits[:-1], [DIGITS] * (len(digits) - 1), key, "card")
    new = iter(moved + check_digit(moved))
    return "".join(next(new) if c.isdigit() else c for c in text)


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "access": _access, "secret": _secret, "date": _date, "day_first": _day_first,
    "day_month": _named_date, "month_day": _named_date, "address": _address, "phone": _phone, "abroad": _other_phone,
    "national": _other_phone, "nine": _other_phone, "card": _card,
}


# By kind, the words before a number that make it something else.
OTHER_NUMBERS = {"day_first": VERSION, "address": VERSION, "phone": REFERENCE, "national": REFERENCE, "nine": REFERENCE}


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms, and how many it got."""
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        label = OTHER_NUMBERS.get(match.lastgroup)
        if label and label.search(text[max(0, match.start() - LABEL_LENGTH) : match.start()]):
            return match[0]
        new = KINDS[match.lastgroup](match[0], key)
        count += new is not None
        return match[0] if new is None else new

    return (PATTERN.sub(replace, text), count) if HINT.search(text) else (text, 0)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``pseudonyms``, which replaces a column of that name.

    Covered are e-mail names, access keys, passwords and tokens, dates from 1900 to 2099 (ISO, in numbers with the year
    last, and with English, French, German or Spanish months), IPv4 addresses, card numbers, and phone numbers: North
    American ones, those with a country code or a leading zero, and Spanish ones of nine digits in groups. Numbers that
    are not valid in their format stay, since they are something else, and so do versions and order or part numbers that
    are named as such. A null text stays null with 0. Every row stands for itself, so repeated rows stay equal.
    ``key`` must not be empty, as anyone could then undo the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = hashlib.blake2b(key.encode()).digest()
    kind = StructType([StructField("text", StringType()), StructField("pseudonyms", IntegerType())])

    @F.pandas_udf(kind)
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else pseudonymise_text(text, secret) for text in texts]
        return pd.DataFrame(rows, columns=["text", "pseudonyms"])

    return (
        docs.drop("pseudonyms")
        .withColumn("_new", rewrite("text"))
        .withColumns({"text": F.col("_new.text"), "pseudonyms": F.col("_new.pseudonyms")})
        .drop("_new")
    )


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms; the key comes from the session setting ``spark.shoplytics.pseudonymKey``.

    Without that setting the result gets a random key of its own: nobody can undo it, and it links with no other result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
