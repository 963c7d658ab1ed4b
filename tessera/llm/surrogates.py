"""Replacing personal data and secrets by surrogates of the same type and format.

All private data is found in the original text, and each find is replaced once. Numbers,
addresses and secrets go through a keyed permutation of all strings of their own format, so
different values stay different and one value always gets the same surrogate, in every
document. Names of people and streets are spelled from syllables of their script with an
ending that fits their gender; the few that would coincide are found over the whole corpus
and spelled anew.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.context import ship_package

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
HEX = DIGITS + "abcdef"

#: Forms of address in English, German, French, Spanish and Russian.
MALE_TITLES = ("Mr", "Herr", "Herrn", "M", "Monsieur", "Sr", "Señor", "г-н", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Mlle", "Madame", "Sra", "Señora", "г-жа", "госпожа")

#: Frequent given names that are no ordinary words in English, German, French or Spanish.
FEMALE_NAMES = (
    "Alice", "Amelie", "Ana", "Andrea", "Anna", "Anne", "Barbara", "Camille", "Carmen", "Catherine", "Charlotte",
    "Christine", "Claudia", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Hannah", "Helen", "Ines", "Isabel", "Jane",
    "Jennifer", "Jessica", "Julia", "Karen", "Laura", "Linda", "Lisa", "Lucia", "Maria", "María", "Marie", "Martha",
    "Mary", "Nancy", "Nathalie", "Nicole", "Olivia", "Patricia", "Petra", "Sabine", "Sandra", "Sarah", "Sofia",
    "Sophie", "Susan", "Ursula", "Victoria",
)
MALE_NAMES = (
    "Alexander", "Andreas", "Andrew", "Antonio", "Brian", "Carlos", "Charles", "Daniel", "David", "Diego", "Edward",
    "Felix", "Fernando", "Francisco", "François", "George", "Hans", "Heinrich", "Henri", "Jacques", "James", "Javier",
    "John", "Jorge", "Joseph", "José", "Juan", "Jürgen", "Kevin", "Klaus", "Louis", "Luis", "Manuel", "Markus",
    "Michael", "Michel", "Miguel", "Nicolas", "Pablo", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard",
    "Robert", "Stefan", "Steven", "Thomas", "William", "Wolfgang",
)
GIVEN_NAMES = dict.fromkeys(FEMALE_NAMES, "f") | dict.fromkeys(MALE_NAMES, "m")
#: What comes before a person's full name, by itself or at the end of a letter.
INTRODUCTIONS = (
    "my name is", "My name is", "ich heiße", "Ich heiße", "mein Name ist", "Mein Name ist", "je m'appelle",
    "Je m'appelle", "me llamo", "Me llamo", "Sincerely,", "Kind regards,", "Best regards,", "Mit freundlichen Grüßen",
)
#: Family names that are ordinary words too and may start with a capital letter for other reasons.
ORDINARY_WORDS = frozenset(map(str.casefold, (
    "baker banks bell bishop black blanc blanco braun brown bush cook cruz field fields fischer fisher fox grand gray "
    "green grey groß hill hunter kaiser keller king klein knight koch lang leon long marshall meyer moreno north "
    "page park parker petit pope price rey rice rose rubio schneider schwarz short stone summers weber weiß west "
    "white winter winters wolf wood woods young"
).split()))

#: Consonants and vowels of the syllables, and the endings of names: women's and men's given
#: names, names of streets, and family names.
SPELLING = {
    "latin": ("bdfgklmnprstv", "aeiou", {"f": "ina", "m": "on", "street": "ow", "": "er"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"f": "ина", "m": "ан", "street": "ов", "": "ев"}),
}

NAME = r"[^\W\d_a-zа-яё][^\W\d_]+(?:[-'][^\W\d_]{2,})?"
#: 13 to 19 digits in one run, in fours, or as 4-6-4 and 4-6-5; the check digit decides.
CARD = (
    r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?:(?P=gap)\d{1,3})?"
    r"|\d{4}(?P<wide>[ -])\d{6}(?P=wide)\d{4,5})(?![\w-])"
)
#: Numbers as 3-3-4, after + or 00 and a country code, after a national 0, as 3-2-2-2, or ten
#: digits in one run. Nine digits as 3-3-3 are left, since amounts are written so too.
PHONE = (
    r"(?<![\w.+-])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ .()/-]{0,2}\d){6,14}|00[1-9]\d{0,2}[ .-](?:[ .()/-]{0,2}\d){6,12}"
    r"|0[1-9](?:[ .-]?\d\d){4}|0[1-9]\d{1,3}[ /-]\d{5,8}|[6-9]\d\d(?:[ .-]\d\d){3}"
    r"|1?[2-9]\d{9})(?![\w-]|\.\d)"
)
#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...")
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<key>(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w))"
    r"|(?P<secret>(?i:(?<!\w)(?:password|passwd|token|secret|api_key)\s?[=:]\s?[\"']?)[A-Za-z0-9+/_-]{8,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    rf"|(?P<card>{CARD})"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    rf"|(?P<phone>{PHONE})"
)
#: What may stand in digits that have the form of a card or account but not its check digits.
UNCHECKED = re.compile(f"(?P<phone>{PHONE})")
TITLED = re.compile(
    rf"(?<!\w)(?P<title>{'|'.join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True))})\.? (?P<name>{NAME}(?: {NAME})?)"
)
INTRODUCED = re.compile(rf"(?<!\w)(?:{'|'.join(INTRODUCTIONS)})\s+(?P<name>{NAME} {NAME})")
#: Any two words with capital letters; the first decides whether they are a name.
FULL_NAME = re.compile(rf"(?<![\w'-])(?P<given>[A-Z][^\W\d_]+) (?=(?P<family>{NAME}))")
#: House number and name of streets as English, German, French and Spanish write them.
STREETS = [
    (("Street", " St.", "Road", " Rd.", "Avenue", "Lane", "Drive", "Boulevard"), re.compile(
        rf"(?<![\w.,-])(?P<house>[1-9]\d{{0,4}}) (?P<street>{NAME}(?: {NAME})?) (?:Street|St\.|Road|Rd\.|Avenue|Lane|Drive|Boulevard)(?!\w)")),
    (("straße ", "strasse ", "gasse "), re.compile(
        r"(?<!\w)(?P<street>[A-ZÄÖÜ][a-zäöüß]+?)(?:straße|strasse|gasse) (?P<house>[1-9]\d{0,3})(?![\w-]|[.,]\d)")),
    ((" rue ", " avenue ", " boulevard "), re.compile(
        rf"(?<![\w.,-])(?P<house>[1-9]\d{{0,3}}),? (?:rue|avenue|boulevard) (?:de la |des |du |de )?(?P<street>{NAME})")),
    (("Calle ", "Avenida "), re.compile(
        rf"(?<!\w)(?:Calle|Avenida) (?:de la |del |de )?(?P<street>{NAME}),? (?P<house>[1-9]\d{{0,3}})(?![\w-]|[.,]\d)")),
]
WORD = re.compile(NAME)
ANY_ENTITY = re.compile("[0-9@]|AKIA|ASIA|[=:]")


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of range(size) that leaves no value in its place.

    A Feistel network over the next even number of bits is walked until it comes back into
    the range; the result is moved on by one and taken back through the network.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(right: int, turn: int) -> int:
        digest = blake2b(right.to_bytes(half // 8 + 1, "big") + bytes([turn]), key=key).digest()
        while len(digest) * 8 < half:
            digest += blake2b(digest, key=key).digest()
        return int.from_bytes(digest, "big") & mask

    def walk(x: int, back: bool) -> int:
        while True:
            left, right = x >> half, x & mask
            for turn in reversed(range(8)) if back else range(8):
                if back:
                    left, right = right ^ mix(left, turn), left
                else:
                    left, right = right, left ^ mix(right, turn)
            x = left << half | right
            if x < size:
                return x

    return value if size < 2 else walk((walk(value, False) + 1) % size, True)


#: Symbols that one permutation covers; longer values are permuted in pieces of this length.
PIECE = 64


def permute_slots(symbols: list[str], slots: list[list[str] | str], key: bytes) -> list[str]:
    """Symbols of the same slots, chosen by one permutation over all their combinations.

    Long values are cut into pieces with a key each, so time grows with the length alone.
    """
    if len(symbols) > PIECE:
        out = []
        for i in range(0, len(symbols), PIECE):
            own = blake2b(i.to_bytes(8, "big"), key=key, digest_size=32).digest()
            out += permute_slots(symbols[i : i + PIECE], slots[i : i + PIECE], own)
        return out
    value = 0
    for symbol, slot in zip(symbols, slots):
        value = value * len(slot) + slot.index(symbol)
    value, out = permute(value, prod(map(len, slots)), key), []
    for slot in reversed(slots):
        value, place = divmod(value, len(slot))
        out.append(slot[place])
    return out[::-1]


def _respell(text: str, key: bytes, slot: Callable[[int, str], str]) -> str:
    """Each letter and digit changed within its slot; case and other signs stay."""
    places = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    symbols = [text[i].lower() for i in places]
    out = list(text)
    changed = permute_slots(symbols, [slot(n, s) for n, s in enumerate(symbols)], key)
    for i, c in zip(places, changed):
        out[i] = c.upper() if text[i].isupper() else c
    return "".join(out)


def _same_kind(place: int, symbol: str) -> str:
    return DIGITS if symbol.isdigit() else LOWER


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` on a payment card."""
    odd = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(odd + sum(map(int, digits[-2::-2]))) % 10)


def is_card(found: str) -> bool:
    """Whether the digits of ``found`` end in their check digit."""
    digits = re.sub(r"\D", "", found)
    return luhn_digit(digits[:-1]) == digits[-1] and digits.strip("0") != ""


def iban_check(country: str, account: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


def is_iban(found: str) -> bool:
    plain = found.replace(" ", "")
    return len(plain) >= 15 and iban_check(plain[:2], plain[4:]) == plain[2:4]


def country_digits(found: str, digits: str) -> int:
    """How many of a phone number's digits are prefixes: a country code, 00 or a national 0."""
    if re.search(r"\d{3}\)? ?[ .-]?\d{3}[ .-]\d{4}$", found) or digits[0] not in "0+" and found[0] != "+":
        return max(0, len(digits) - 10)
    if found[0] != "+" and not digits.startswith("00"):
        return 1
    start = 0 if found[0] == "+" else 2
    start += COUNTRY.match(digits[start:]).end()
    return start + (digits[start] == "0")


def replace_value(kind: str, found: str, key: bytes) -> str:
    """The surrogate of an e-mail address, number, key or secret in the format it has."""
    if kind == "email":
        body, _, ending = found.rpartition(".")
        return f"{_respell(body, key, _same_kind)}.{ending}"
    if kind == "key":
        return found[:4] + _respell(found[4:], key, _same_kind)
    if kind == "secret":
        start = re.match(r"\w+\s?[=:]\s?[\"']?", found).end()
        value = found[start:]
        plain = set(value) <= set(HEX)
        return found[:start] + _respell(value, key, (lambda i, c: HEX) if plain else _same_kind)
    if kind == "ip":
        first, *rest = map(int, found.split("."))
        public = [n for n in range(1, 224) if n not in (10, 127)]
        slots = [public if first in public else [first], *[range(256)] * 3]
        return ".".join(map(str, permute_slots([first, *rest], slots, key)))
    if kind == "iban":
        account = _respell(found[4:], key, _same_kind)
        return found[:2] + iban_check(found[:2], account.replace(" ", "")) + account
    if kind == "address":
        return "".join(permute_slots(list(found), [DIGITS[1:], *[DIGITS] * (len(found) - 1)], key))
    digits = re.sub(r"\D", "", found)
    if kind == "card":
        valid = luhn_digit(digits[:-1]) == digits[-1]
        body = _respell(digits[1:-1] if valid else digits[1:], key, _same_kind)
        digits = digits[0] + body + (luhn_digit(digits[0] + body) if valid else "")
    elif kind == "phone":
        # country code and exchange stay, so a number and its short form agree
        start = country_digits(found, digits)
        if len(digits) - start != 10:
            left = iter(digits[: start + 1] + _respell(digits[start + 1 :], key, _same_kind))
            return re.sub(r"\d", lambda _: next(left), found)
        area, line = digits[-10:-7], digits[-4:]
        wide = "23456789" if area[0] in "23456789" else "01"
        body = "".join(permute_slots(list(area + line), [wide, *[DIGITS] * 6], key))
        digits = digits[:-10] + body[:3] + digits[-7:-4] + body[3:]
    else:
        digits = _respell(digits, key, _same_kind)
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), found)


def spell_name(gender: str, word: str, key: bytes, syllables: int, attempt: int = 0) -> str:
    """A made-up name in the script of ``word``, with an ending for the gender."""
    script = "cyrillic" if re.match("[Ѐ-ӿ]", word) else "latin"
    consonants, vowels, endings = SPELLING[script]
    n = int.from_bytes(blake2b(f"{gender} {attempt} {word}".encode(), key=key).digest(), "big")
    out = ""
    for _ in range(syllables):
        n, c = divmod(n, len(consonants))
        n, v = divmod(n, len(vowels))
        out += consonants[c] + vowels[v]
    return (out + consonants[n % len(consonants)] + endings[gender]).capitalize()


class Find(NamedTuple):
    """Private data in a text; names have a gender, "street" for streets, "" for family names."""

    start: int
    end: int
    kind: str
    gender: str = ""


def find_values(text: str) -> Iterator[Find]:
    """Addresses, numbers, keys and secrets. Cards and accounts count if their check digits are right."""
    if not ANY_ENTITY.search(text):
        return
    for match in ENTITY.finditer(text):
        kind, found, start = match.lastgroup, match[0], match.start()
        if kind == "card" and match["gap"] and not is_card(found):
            found = found[:19]  # a short number may follow a card in fours
        while kind == "iban" and " " in found and not is_iban(found):
            found = found.rpartition(" ")[0]  # and a word in capitals an account
        if kind == "card" and not is_card(found) or kind == "iban" and not is_iban(found):
            yield from (Find(start + m.start(), start + m.end(), "phone") for m in UNCHECKED.finditer(match[0]))
        else:
            yield Find(start, start + len(found), kind)


def find_streets(text: str) -> Iterator[Find]:
    for signs, pattern in STREETS:
        if any(sign in text for sign in signs):
            for match in pattern.finditer(text):
                yield Find(*match.span("house"), "address")
                yield Find(*match.span("street"), "name", "street")


def find_people(text: str) -> Iterator[Find]:
    """Names after a form of address or an introduction, full names with a frequent given name,
    and the same names elsewhere in the text.

    A family name that is an ordinary word too is left where it stands alone.
    """
    genders: dict[str, str] = {}
    sure: set[int] = set()

    def take(start: int, name: str, gender: str) -> None:
        *given, family = name.split(" ")
        for word in given:
            genders.setdefault(word.casefold(), gender or GIVEN_NAMES.get(word, ""))
        genders.setdefault(family.casefold(), "")
        sure.update((start, start + len(name) - len(family)))

    for match in TITLED.finditer(text):
        take(match.start("name"), match["name"], "m" if match["title"] in MALE_TITLES else "f")
    for match in INTRODUCED.finditer(text):
        take(match.start("name"), match["name"], "")
    for match in FULL_NAME.finditer(text):
        if match["given"] in GIVEN_NAMES:
            take(match.start(), match[0] + match["family"], "")
    if not genders:
        return
    for match in WORD.finditer(text):
        word = match[0].casefold()
        if word in genders and (match.start() in sure or word not in ORDINARY_WORDS):
            yield Find(*match.span(), "name", genders[word])


def find_private(text: str) -> list[Find]:
    """All private data of a text in order; no two finds overlap."""
    finds: list[Find] = []
    rest = text
    for search in (find_values, find_streets, find_people):
        kept, parts, at = [], [], 0
        for find in sorted(search(rest)):
            if find.start >= at:
                kept.append(find)
                parts += [rest[at : find.start], "\0" * (find.end - find.start)]
                at = find.end
        finds += kept
        # what is found is blanked, so that nothing is found in it again
        rest = "".join(parts) + rest[at:]
    return sorted(finds)


def _spell_names(docs: DataFrame, key: bytes) -> tuple[int, dict[tuple[str, str], int]]:
    """Syllables per name, and the attempt of each name whose first spelling is taken.

    Names get so many syllables that chance makes about one pair in the corpus coincide, so
    only a few come back to the driver.
    """

    def find(batches):
        for batch in batches:
            texts = [text.as_py() for text in batch.column(0) if text.is_valid]
            names = {(f.gender, t[f.start : f.end].casefold()) for t in texts for f in find_private(t) if f.kind == "name"}
            columns = zip(*names) if names else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["gender", "word"])

    names = docs.select("text").mapInArrow(find, "gender string, word string").distinct().persist()
    n, syllables = names.count(), 2
    while 65**syllables < n * n:
        syllables += 1
    attempts: dict[tuple[str, str], int] = {}
    again = True
    while again:
        taken = dict(attempts)

        def spell(batches):
            for batch in batches:
                pairs = list(zip(*(c.to_pylist() for c in batch.columns)))
                spelled = [spell_name(*pair, key, syllables, taken.get(pair, 0)) for pair in pairs]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled, pa.string())], names=["gender", "word", "spelled"])

        first = Window.partitionBy("spelled").orderBy("word", "gender")
        spelled = names.mapInArrow(spell, "gender string, word string, spelled string")
        again = spelled.withColumn("place", F.row_number().over(first)).where("place > 1").collect()
        attempts |= {(r.gender, r.word): attempts.get((r.gender, r.word), 0) + r.place - 1 for r in again}
    names.unpersist()
    return syllables, attempts


def replace_private_data(docs: DataFrame, key: str = "surrogates") -> DataFrame:
    """Texts with all personal data and secrets replaced by surrogates under ``key``.

    Finds e-mail addresses, national and international phone numbers, card and bank account
    numbers with right check digits, social-security numbers, IPv4 addresses, access keys,
    passwords and tokens, streets with a house number, and people's names: after a form of
    address or an introduction, or with a frequent given name. A name found so is also
    replaced elsewhere in its document. Returns doc_id, text, n_replaced and kinds (sorted,
    each once), one row per input row, so repeated rows stay and get equal results. Text
    without such data is returned as it is, and a null text stays null. Other columns of
    ``docs`` are left out.
    """
    ship_package(docs.sparkSession)
    secret = blake2b(key.encode(), digest_size=32).digest()
    syllables, attempts = _spell_names(docs, secret)

    def surrogate(find: Find, found: str) -> str:
        if find.kind != "name":
            return replace_value(find.kind, found, secret)
        word = (find.gender, found.casefold())
        new = spell_name(*word, secret, syllables, attempts.get(word, 0))
        return new.upper() if found.isupper() else new

    def rewrite(text: str) -> tuple[str, list[str]]:
        parts, at, finds = [], 0, find_private(text)
        for find in finds:
            parts += [text[at : find.start], surrogate(find, text[find.start : find.end])]
            at = find.end
        return "".join(parts) + text[at:], [find.kind for find in finds]

    def replace(batches):
        for batch in batches:
            found = [rewrite(t.as_py()) if t.is_valid else (None, []) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([t for t, _ in found], pa.string()),
                    pa.array([len(k) for _, k in found], pa.int32()),
                    pa.array([sorted(set(k)) for _, k in found], pa.list_(pa.string())),
                ],
                names=["doc_id", "text", "n_replaced", "kinds"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        replace, f"doc_id {id_type}, text string, n_replaced int, kinds array<string>"
    )
