"""Replacing personal data and secrets by surrogates of the same kind.

Detected entities are e-mail addresses, telephone numbers, payment card and account
numbers with valid check digits, social security numbers, network addresses, passwords and
keys, full names with a known given name, and any names after a title or after "name:".
Where a text names someone in full, the parts of that name are replaced in the rest of it
too. Each entity is replaced by a made-up one that looks alike: digits stay digits, vowels
stay vowels of the same script and case, cards and accounts keep valid check digits, a
known given name becomes another one of the same gender and script. All other names become
made-up words, which have no gender but for their endings.

A surrogate depends only on the entity and a secret key, so an entity has the same
surrogate wherever it occurs. All strings of the same form stand in a keyed cyclic order,
and each is replaced by the next. So different entities get different surrogates, and none
stays as it is, however many there are. Before anything is replaced, the distinct entities
of the whole corpus are checked for that; should any collide, the key is varied and the
check repeated.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.given_names import GIVEN_NAMES
from tradetally.llm.tables import free_name, saved, table

# Characters are exchanged only within a line.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü", "çñß", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "ÇÑ",
    "ąęěőůű", "ćčďğłńňřśšťźżž", "ĄĘĚŐŮŰ", "ĆČĎĞŁŃŇŘŚŠŤŹŻŽ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    # Letters of Hebrew, Arabic, Thai, Japanese, Chinese and Korean.
    *("".join(map(chr, range(first, last + 1))) for first, last in (
        (0x5D0, 0x5EA), (0x627, 0x64A), (0xE01, 0xE2E), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FFF),
        (0xAC00, 0xD7A3))),
)
_HEX = ("0123456789abcdef",)
# Endings of surnames that show the gender and are kept.
_GENDERED = re.compile(r"(?:ова|ева|ина|ая|ов|ев|ин|ий|ska|ski|ópoulos|όπουλος|οπούλου)$")
_NAMES_BY_NAME = {name: names for names in GIVEN_NAMES for name in names}

_CAPITAL = "[" + "".join(char for char in map(chr, range(0x530)) if char.isupper()) + "]"
# Also names such as O'Neil, Smith-Jones and McDonald, and initials.
_CAPITALISED = rf"{_CAPITAL}(?<!\w\w)(?:(?:[^\W\d_]|['’-](?={_CAPITAL}))++|\.(?= {_CAPITAL}))"
_TITLED = rf"(?P<titled>{_CAPITALISED}(?: {_CAPITALISED})*)"

_PATTERNS = {
    "private": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*(?P<private>[^-]+?)\s*-----END "),
    "key": re.compile(r"\b(?:AKIA|ASIA)(?P<key>[0-9A-Z]{16})\b|\b(?:gh[pousr]_|sk-|sk_live_|xox[abp]-)(?P<key2>[\w-]{16,})"
                      # Web tokens begin with an encoded brace and quotation mark.
                      r"|\beyJ(?P<key3>[\w-]{8,}\.[\w-]{8,}(?:\.[\w-]+)?)"),
    # Short passwords, and those in a sentence, are told from words by a digit.
    "password": re.compile(r"(?i:(?:password|passwd|pwd)\b[\"']?\s*(?:[:=]|\bis\b:?)\s*[\"']?)"
                           r"(?P<password>(?=[^\s\"',;]*[0-9])[^\s\"',;]{4,}(?<![.!?]))"),
    "secret": re.compile(r"(?i:(?:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)"
                         r"(?P<secret>[A-Za-z0-9+/_.~-]{8,})"),
    "email": re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})"),
    "account": re.compile(r"\b(?P<account>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    "social": re.compile(r"(?<![\w-])(?P<social>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    "network": re.compile(r"(?<![\w:.])(?=[0-9A-Fa-f:]*::|(?:[0-9A-Fa-f]{1,4}:){7})"
                          r"(?P<network>[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"),
    "card": re.compile(r"(?<![0-9.-])(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9-])"),
    "phone": re.compile(r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?(?P<phone>\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])"
                        r"|(?<![\w.])\+[0-9]{1,3}[ .-](?P<phone2>[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){2,4})(?![0-9])"
                        r"|(?<![\w.-])(?P<phone3>[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9-])"
                        # Without a separator only the known country codes tell where the number begins.
                        r"|(?<![\w.])\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
                        r"(?P<phone4>[0-9]{2,12}(?:[ .-]?[0-9]{2,4}){2,4})(?![0-9])"
                        # National numbers after their leading zero, 9 to 12 digits with it.
                        r"|(?<![\w.,+-])0(?=(?: ?[0-9]){8,11}(?! ?[0-9]))(?P<phone5>[0-9]{1,4}(?: [0-9]{2,8}){1,5})(?![0-9])"),
    "address": re.compile(r"(?<![\w.])(?P<address>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\.?[0-9])"),
    "titled": re.compile(rf"\b(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Frau|Mme|Madame|Monsieur|Señora?|Sra?)\b\.? )++{_TITLED}"
                         rf"|(?:(?<![A-Za-z])[Nn]ame|(?<=[a-z])Name|NAME)[\"']?[ \t]*[:=][ \t]*[\"']?{_TITLED.replace('titled', 'titled2')}"),
    # Capitalised words in a row, in which a name may begin at any.
    "name": re.compile(rf"(?P<name>{_CAPITALISED}(?: {_CAPITALISED})+)"),
}
# Cheap signs without which a pattern cannot match.
_HINTS: dict[str, Callable[[str], object]] = {
    **dict.fromkeys(("card", "phone", "address"), re.compile(r"\d").search),
    "key": re.compile(r"AKIA|ASIA|gh[pousr]_|sk-|sk_|xox|eyJ").search, "private": re.compile("PRIVATE KEY").search,
    "password": re.compile(r"(?i:passw|pwd)").search, "account": re.compile(r"[A-Z]{2}\d\d").search,
    "social": re.compile(r"\d-\d\d-\d").search, "network": re.compile(r"[0-9A-Fa-f]:").search,
    "secret": re.compile(r"[:=]").search, "email": re.compile("@").search,
    "titled": re.compile(r"[Nn]ame|NAME|M[rsm]|Miss|Dr|Prof|Herr|Frau|Mad|Mons|Señ|Sr").search, "name": lambda text: True,
}


def next_in_order(values: list[int], sizes: list[int], tweak: bytes, key: bytes) -> list[int]:
    """What follows ``values`` in a keyed cyclic order of all lists whose k-th value is below ``sizes[k]``."""
    def number(part: slice) -> tuple[int, int]:
        total, limit = 0, 1
        for value, size in zip(values[part], sizes[part]):
            total, limit = total * size + value, limit * size
        return total, limit

    halves, limits = map(list, zip(number(slice(0, None, 2)), number(slice(1, None, 2))))

    def move(turn: int, sign: int) -> None:
        # Each half moves by a keyed hash of the other, which can be undone.
        side = turn % 2
        digest = blake2b(b"%d %d " % (turn, halves[1 - side]) + tweak, key=key, digest_size=32).digest()
        halves[side] = (halves[side] + sign * int.from_bytes(digest)) % limits[side]

    # Mix to find the place in the order, go on by one place, and undo the mixing.
    for turn in range(8):
        move(turn, 1)
    carry, halves[0] = divmod(halves[0] + 1, limits[0])
    halves[1] = (halves[1] + carry) % limits[1]
    for turn in reversed(range(8)):
        move(turn, -1)
    result = [0] * len(values)
    for start, total in enumerate(halves):
        for place in reversed(range(start, len(values), 2)):
            total, result[place] = divmod(total, sizes[place])
    return result


def exchanged(text: str, tweak: str, key: bytes, alphabets: tuple[str, ...] = ALPHABETS,
              is_alike: Callable[[str], bool] = lambda text: True) -> str:
    """``text`` with its characters exchanged within their alphabets, others kept.

    Texts that are not alike are passed over, so that those that are stay among themselves.
    """
    places = [(k, alphabet) for k, char in enumerate(text) for alphabet in alphabets if char in alphabet]
    # Texts of another form have an order of their own.
    form = "".join(alphabet[0] for _, alphabet in places)
    values, chars = [alphabet.index(text[k]) for k, alphabet in places], list(text)
    while True:
        values = next_in_order(values, [len(alphabet) for _, alphabet in places], f"{tweak} {form}".encode(), key)
        for (k, alphabet), value in zip(places, values):
            chars[k] = alphabet[value]
        # The order is a cycle, so at the latest the text itself ends the search.
        if is_alike(found := "".join(chars)) or found == text:
            return found


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(digit) * (2 - k % 2), 10)) for k, digit in enumerate(reversed(digits)))
    return str(-total % 10)


def _like(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), pattern)


def _email(value: str, key: bytes) -> str:
    user, _, domain = value.lower().partition("@")
    host, _, top = domain.rpartition(".")
    return f"{exchanged(user, 'user', key)}@{exchanged(host, 'host', key)}.{top}"


def _card(value: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", value)
    body = digits[0] + exchanged(digits[1:-1], "card", key)
    return _like(value, body + _check_digit(body))


def _address(value: str, key: bytes) -> str:
    return ".".join(map(str, next_in_order(list(map(int, value.split("."))), [256] * 4, b"address", key)))


def _name(value: str, key: bytes) -> str:
    return " ".join(_name_part(part, key) for part in value.split(" "))


def _name_part(part: str, key: bytes) -> str:
    if len(part) > 2 and part.isupper() and part.title().upper() == part:
        # Names in capitals get the same surrogate as others, in capitals.
        return _name_part(part.title(), key).upper()
    if part in _NAMES_BY_NAME:
        # Every given name is followed by the next in a keyed order of its list.
        order = sorted(_NAMES_BY_NAME[part], key=lambda name: blake2b(name.encode(), key=key).digest())
        return order[(order.index(part) + 1) % len(order)]
    stem = _stem(part)
    ending = part[len(stem):]
    # A family name without such an ending does not get one, and so never meets one that has it.
    return exchanged(stem, "family", key, is_alike=lambda name: name + ending not in _NAMES_BY_NAME and (
        stem != part or _stem(name) == name)) + ending


def _stem(family: str) -> str:
    """A family name without an ending that shows the gender."""
    ending = _GENDERED.search(family)
    stem = family[:ending.start()] if ending and ending.start() > 1 else family
    return stem if _can_change(stem) else family


def _can_change(text: str) -> bool:
    return any(char in alphabet for char in text for alphabet in ALPHABETS)


def _account(value: str, key: bytes) -> str:
    body = exchanged(value[4:], "account", key)
    return value[:2] + f"{98 - _remainder(value[:2] + '00' + body):02}" + body


def _remainder(account: str) -> int:
    """By 97 of an account number as a number, which is one if its check digits are right."""
    account = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _private(value: str, key: bytes) -> str:
    """Long secrets piece by piece, so that all of them changes."""
    return "".join(exchanged(value[at:at + 32], f"private {at}", key) for at in range(0, len(value), 32))


def _secret(value: str, key: bytes) -> str:
    if len(value) > 64:
        return _private(value, key)
    if _is_hex(value):
        return exchanged(value, "hex", key, _HEX)
    return exchanged(value, "secret", key, is_alike=lambda text: not _is_hex(text))


def _is_hex(text: str) -> bool:
    return re.fullmatch("[0-9a-f]+", text) is not None


_SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "key": _secret, "secret": _secret, "password": _secret, "private": _private, "account": _account,
    "network": lambda value, key: exchanged(value.lower(), "network", key, _HEX),
    "social": lambda value, key: exchanged(value, "social", key),
    "email": _email, "card": _card, "address": _address, "titled": _name, "name": _name,
    "phone": lambda value, key: _like(value, exchanged(re.sub(r"\D", "", value), "phone", key)),
}


def _is_entity(kind: str, value: str) -> bool:
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        return _check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1
    if kind == "address":
        return all(int(part) < 256 for part in value.split("."))
    if kind == "account":
        return _remainder(value) == 1
    # A row of dashes or underscores to fill in hides nothing.
    private = value.lower().rpartition(".")[0] if kind == "email" else value
    return _can_change(private)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Where entities begin and end, and their kind; earlier patterns win over later ones."""
    found = []
    for kind, pattern in _PATTERNS.items():
        if not _HINTS[kind](text):
            continue
        for match in pattern.finditer(text):
            begin, end = match.span(match.lastgroup)
            if kind == "name":
                # The name begins with the first given name that another word follows.
                words = text[begin:end].split(" ")
                known = next((k for k, word in enumerate(words[:-1]) if word in _NAMES_BY_NAME or (
                    len(word) > 2 and word.isupper() and words[k + 1].isupper() and word.title() in _NAMES_BY_NAME)), None)
                if known is None:
                    continue
                begin += sum(len(word) + 1 for word in words[:known])
            if _is_entity(kind, text[begin:end]) and all(end <= a or b <= begin for a, b, _ in found):
                found.append((begin, end, kind))
    return sorted(found + _later_mentions(text, found))


def _later_mentions(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Where else the text has parts of the names that were found, as written there or in capitals."""
    parts = {part for begin, end, kind in found if kind in ("name", "titled")
             for part in text[begin:end].split(" ") if len(part.rstrip(".")) > 1}
    if not parts:
        return []
    parts |= {part.upper() for part in parts} | {part.title() for part in parts if part.isupper()}
    pattern = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(map(re.escape, parts), key=len, reverse=True))})(?!\w)")
    starts = sorted(found)
    places = [begin for begin, *_ in starts]
    mentions = []
    for match in pattern.finditer(text):
        before = bisect_right(places, match.start()) - 1
        after = before + 1
        if (before < 0 or starts[before][1] <= match.start()) and (after == len(starts) or match.end() <= places[after]):
            mentions.append((*match.span(), "name"))
    return mentions


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates in place of its entities, and how many there are."""
    parts, at, found = [], 0, find_entities(text)
    for begin, end, kind in found:
        parts += text[at:begin], _SURROGATES[kind](text[begin:end], key)
        at = end
    return "".join([*parts, text[at:]]), len(found)


def _canonical(kind: str, value: str) -> str:
    """The same for all spellings of an entity that get the same surrogate."""
    if kind == "address":
        return ".".join(str(int(part)) for part in value.split("."))
    return re.sub(r"\D", "", value) if kind in ("card", "phone") else value.lower() if kind in ("email", "network") else value


def safe_key(docs: DataFrame, key: bytes) -> bytes:
    """``key``, varied until no two entities of ``docs`` share a surrogate and all change."""
    def entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, _canonical(kind, text[begin:end])) for text in (value.as_py() for value in batch.column(0))
                     for begin, end, kind in find_entities(text)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind for kind, _ in found], pa.string()), pa.array([value for _, value in found], pa.string())],
                ["kind", "value"])

    distinct = saved(docs.where("text is not null").select("text").mapInArrow(
        entities, "kind string, value string").distinct(), "entities")
    for attempt in chain([b""], (b"%d" % k for k in range(1, 1_000))):
        varied = blake2b(attempt, key=key, digest_size=32).digest()

        @F.arrow_udf("string")
        def surrogate(kinds: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array([_SURROGATES[kind](value, varied) for kind, value in
                             zip(kinds.to_pylist(), values.to_pylist())], pa.string())

        made = distinct.select("kind", "value", surrogate("kind", "value").alias("surrogate"))
        clashes = made.groupBy("kind", "surrogate").agg(
            F.count("*").alias("entities"), F.max(F.col("value") == F.col("surrogate")).alias("unchanged"))
        if clashes.where("entities > 1 or unchanged").isEmpty():
            return varied
    raise RuntimeError("no key gives all entities surrogates of their own")


def with_surrogates(docs: DataFrame, key: bytes, count: str | None = "n_replaced") -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced.

    All columns stay, and one named ``count`` is added with the number of replaced entities
    (a column of that name is replaced; with None there is no such column). Null and empty texts stay as they are. Repeated
    rows get equal texts. No rows give no rows. ``key`` has up to 64 bytes.
    """
    varied = safe_key(docs, key)

    @F.arrow_udf("text string, n_replaced int")
    def replaced(texts: pa.Array) -> pa.Array:
        # Few texts at once are held as Python strings.
        return pa.concat_arrays([replaced_few(texts.slice(at, 500)) for at in range(0, max(len(texts), 1), 500)])

    def replaced_few(texts: pa.Array) -> pa.Array:
        found = [replace_entities(text, varied) if text else (text, 0) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())],
            ["text", "n_replaced"])

    result = free_name(docs, "replaced")
    changed = {"text": F.col(f"{result}.text")} | ({count: F.col(f"{result}.n_replaced")} if count else {})
    return docs.withColumn(result, replaced("text")).withColumns(changed).drop(result)


def anonymised_documents(spark: SparkSession, sf_dir: str, key: bytes = b"corpus") -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return with_surrogates(table(spark, sf_dir, "documents"), key).select("doc_id", "text", "n_replaced")
