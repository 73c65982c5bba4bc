"""Replacement of personal data and secrets by keyed surrogates of the same kind and format.

Every character of an entity is exchanged for another of its class (digit,
vowel or consonant of its script), by a keyed permutation of all strings of that
form.  The exchange is therefore one-to-one: different entities never get the
same surrogate, and one entity gets the same surrogate in every document,
however it is punctuated or capitalised.  Addresses stay addresses, card numbers
keep a valid check digit and given names keep their gender.  Everything is built
from column functions.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters exchanged for one another: digits, then vowels and consonants of the Latin, Cyrillic and Greek scripts.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX_CLASSES = ["0123456789", "abcdef"]

# Common given names by gender and script.
GIVEN_NAMES = [
    ["James", "John", "Robert", "Michael", "William", "David", "Richard", "Thomas", "Daniel", "Peter", "Paul", "Carlos"],
    ["Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Jessica", "Sarah", "Karen", "Anna", "Laura", "Maria"],
    ["Александр", "Дмитрий", "Сергей", "Андрей", "Алексей", "Иван", "Михаил", "Николай"],
    ["Анна", "Елена", "Ольга", "Наталья", "Мария", "Татьяна", "Ирина", "Светлана"],
]
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Sr|Sra"

ADDRESS = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ASSIGNED = r"\b(?:[Pp]assword|PASSWORD|passwd|[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Aa]pi[_-]?[Kk]ey|API_KEY)\s{0,2}[=:]\s{0,2}[\"']?"
SECRET = ASSIGNED + r"[^\s\"'=:]{6,}"
ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
HEX_KEY = r"\b(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,64}\b"
NETWORK = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
# Country codes; none is the beginning of another.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
ABROAD = r"(?:\+|(?<![\w.])00)"
# A national number is no part of a longer number, of a word or of a path.
ALONE, ENDED = r"(?<!\w)(?<!\d[.,-]|[a-z]/)", r"(?!\w|[.,-]\d)"
FRENCH = "|".join(rf"(?:{gap}\d\d){{4}}" for gap in ("", " ", "[.]", "-"))
PHONES = [
    # International numbers: of known length in North America, France and Spain, then an area code and one or more groups.
    rf"{ABROAD}1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}(?!\d)",
    rf"{ABROAD}3[34][ .-]?(?:\(0\) ?)?\d(?:[ .-]?\d){{8}}(?!\d)",
    rf"{ABROAD}{COUNTRY}[ .-]?(?:\(0\) ?)?(?:\(\d{{1,4}}\)|\d{{1,4}})[ ./-]?\d{{5,10}}(?!\d)",
    rf"{ABROAD}{COUNTRY}[ .-]?(?:\(0\) ?)?(?:\(\d{{1,4}}\)[ .-]?)?\d(?:[ ./-]?\d){{5,11}}(?!\d)",
    # National numbers: French, German, Spanish, North American.
    rf"{ALONE}0[1-9](?:{FRENCH}){ENDED}",
    rf"(?:\(0[1-9]\d{{1,3}}\) ?|{ALONE}0[1-9]\d{{1,3}}(?: ?[/-] ?| ))(?:\d{{5,9}}|\d(?:[ -]?\d){{4,8}}){ENDED}",
    rf"{ALONE}0[1-9]\d{{8,10}}{ENDED}",
    rf"{ALONE}(?:[6-9]\d{{8}}|[6-9]\d\d[ -]\d{{3}}[ -]\d{{3}}|[6-9]\d\d(?:[ -]\d\d){{3}}|[89]\d[ -]\d{{3}}(?:[ -]\d\d){{2}}){ENDED}",
    rf"{ALONE}1?[2-9]\d\d[2-9]\d{{6}}{ENDED}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|(?<!\d)\d{2,4}[ .-])\d{3}[ .-]?\d{4}(?!\d)",
]
# What stands before the number that is the same from home and abroad.
DIALLED_FIRST = rf"^(?:(?:\+|00){COUNTRY}(?:[ .-]?\(0\))?|1(?=(?:\D*\d){{10}}$)|\(?0)"
PHONE = "|".join(PHONES)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PERSON = (rf"\b(?:{TITLES})\.?\s\p{{Lu}}\p{{Ll}}+(?:\s\p{{Lu}}\p{{Ll}}+)?"
          rf"|\b(?:{'|'.join(n for names in GIVEN_NAMES for n in names)})\s\p{{Lu}}\p{{Ll}}+\b")
KINDS = {"address": ADDRESS, "secret": f"{SECRET}|{ACCESS_KEY}|{HEX_KEY}", "network": NETWORK, "account": ACCOUNT,
         "card": CARD, "social": SOCIAL, "phone": PHONE, "person": PERSON}
ANY = "|".join(KINDS.values())
# A text without any of these holds no entity; looking for them is much faster than trying every pattern everywhere.
SIGN = "[0-9@=:]"
NAME_START = rf"\b(?=\p{{Lu}})(?:{TITLES}|{'|'.join(n for names in GIVEN_NAMES for n in names)})\b"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def characters(text: Column) -> Column:
    """The characters of a string as an array, empty for an empty string."""
    return F.filter(F.split(text, ""), lambda c: c != "")


def keystream(key: str, half: Column, turn: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half).cast("binary"), 256)


def exchanged(text: Column, stream: Column, classes: list[str]) -> Column:
    """Each character moved along its class by two digits of the hexadecimal ``stream``."""

    def one(c: Column, i: Column, digits: Column) -> Column:
        move = F.conv(F.substr(digits, (i * 2) % 64 + 1, F.lit(2)), 16, 10).cast("int")
        out = c
        for letters in classes:
            at = F.instr(F.lit(letters), c)
            out = F.when(at > 0, F.substr(F.lit(letters), (at - 1 + move) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return let(stream, lambda digits: F.array_join(F.transform(characters(text), lambda c, i: one(c, i, digits)), ""))


def permuted(text: Column, key: str, classes: list[str] = CLASSES) -> Column:
    """A keyed permutation of the strings with the classes of ``text``: each half in turn moves by a hash of the other."""
    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("a"), F.substr(text, middle + 1, F.length(text)).alias("b"))
    # The halves change places four times, so they end where they began.
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, lambda s, turn: F.struct(
        s["b"].alias("a"), exchanged(s["a"], keystream(key, s["b"], turn), classes).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def refitted(written: Column, plain: Column) -> Column:
    """``plain`` characters laid into the punctuation and capitals of ``written``."""

    def one(c: Column, i: Column, letters: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(written, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        new = F.substr(letters, place, F.lit(1))
        return F.when(~c.rlike(r"[\p{L}\p{N}]"), c).when(c != F.lower(c), F.upper(new)).otherwise(new)

    return let(plain, lambda letters: F.array_join(F.transform(characters(written), lambda c, i: one(c, i, letters)), ""))


def masked(written: Column, key: str) -> Column:
    """The surrogate of a string by permutation of its letters and digits; hexadecimal stays hexadecimal."""
    plain = F.lower(F.regexp_replace(written, r"[^\p{L}\p{N}]", ""))
    return refitted(written, let(plain, lambda p: F.when(
        p.rlike("^[0-9a-f]{16,}$"), permuted(p, key, HEX_CLASSES)).otherwise(permuted(p, key))))


def secret_surrogate(written: Column, key: str) -> Column:
    """Another secret; what names it (``password=``, the prefix of an access key) stays."""
    name = F.regexp_extract(written, f"^(?:{ASSIGNED}|AKIA)", 0)
    return F.concat(name, let(F.substr(written, F.length(name) + 1, F.length(written)), lambda v: masked(v, key)))


def network_surrogate(written: Column, key: str) -> Column:
    """Another IPv4 address: two 16-bit halves, each moved in turn by a hash of the other."""
    part = F.transform(F.split(written, r"\."), lambda p: p.cast("int"))
    start = let(part, lambda p: F.struct((p[0] * 256 + p[1]).alias("a"), (p[2] * 256 + p[3]).alias("b")))

    def turn(s: Column, t: Column) -> Column:
        move = F.conv(F.substr(keystream(key, s["b"].cast("string"), t), F.lit(1), F.lit(4)), 16, 10).cast("int")
        return F.struct(s["b"].alias("a"), ((s["a"] + move) % 65536).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, turn, lambda s: F.concat_ws(
        ".", *[(F.shiftright(s[half], bits) % 256).cast("string") for half in "ab" for bits in (8, 0)]))


def check_digit(body: Column) -> Column:
    """The digit that makes a card number of ``body`` valid."""
    return F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function(
        "luhn_check", F.concat(body, d.cast("string"))))[0]


def card_surrogate(written: Column, key: str) -> Column:
    """Another card number.  Its last digit is as far from the valid one as before, so valid numbers stay valid."""

    def exchange(digits: Column) -> Column:
        old = F.substr(digits, F.lit(1), F.length(digits) - 1)
        off = F.substr(digits, F.length(digits), F.lit(1)).cast("int") - check_digit(old) + 10
        return let(permuted(old, key), lambda new: F.concat(new, ((check_digit(new) + off) % 10).cast("string")))

    return refitted(written, let(F.regexp_replace(written, r"\D", ""), exchange))


def exchanged_names(key: str) -> dict[str, str]:
    """Each listed given name and the one that stands for it: the next of its gender and script in an order set by the key."""
    out = {}
    for names in GIVEN_NAMES:
        order = sorted(names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        out |= dict(zip(order, order[1:] + order[:1]))
    return out


def person_surrogate(written: Column, key: str) -> Column:
    """Another name: listed given names are exchanged among themselves, all others letter by letter.

    A name that would become a listed one moves on until it isn't listed, so
    that it never meets the surrogate of another; this stays one-to-one.
    """
    names = exchanged_names(key)
    listed = F.create_map(*[F.lit(n) for pair in names.items() for n in pair])
    steps = F.sequence(F.lit(1), F.lit(len(names)))

    def one(word: Column) -> Column:
        other = F.aggregate(steps, masked(word, key), lambda new, _: F.when(new.isin(*names), masked(new, key)).otherwise(new))
        return F.when(word.rlike(rf"^(?:{TITLES})\.?$"), word).when(word.isin(*names), listed[word]).otherwise(other)

    return F.array_join(F.transform(F.split(written, r"\s"), one), " ")


def kind_of(entity: Column) -> Column:
    """The kind of a found entity, by the first pattern that fits all of it."""
    first = F.lit("account")
    for kind in reversed(["address", "secret", "network", "card", "social", "phone", "person"]):
        pattern = KINDS[kind]
        first = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(first)
    return first


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity.

    Mail addresses move to the reserved top-level domain ``example``, behind
    their own, so that none belongs to anybody.  Phone numbers keep their
    country code or leading zero, so that a number written with either gets the
    same digits.
    """
    domain = F.regexp_extract(entity, r"\.[^.@]+$", 0)
    address = F.concat(masked(F.substr(entity, F.lit(1), F.length(entity) - F.length(domain)), key), domain, F.lit(".example"))
    phone = let(F.regexp_extract(entity, DIALLED_FIRST, 0), lambda first: F.concat(
        first, masked(F.substr(entity, F.length(first) + 1, F.length(entity)), key)))

    return let(kind_of(entity), lambda kind: F.when(kind == "address", address)
               .when(kind == "network", network_surrogate(entity, key)).when(kind == "card", card_surrogate(entity, key))
               .when(kind == "phone", phone).when(kind == "person", person_surrogate(entity, key))
               .when(kind == "secret", secret_surrogate(entity, key)).otherwise(masked(entity, key)))


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in column ``text`` replaced; all other columns stay as they are.

    Null texts stay null and texts without entities stay as they are.  The same
    ``key`` gives the same surrogates in any run, so tables can be treated one
    by one.  All entities of ``docs`` are checked first: should two of them get
    one surrogate, all but the first get another by a key of their own.
    """
    moved = [r.entity for r in clashing_entities(docs, key, text).collect()]
    held = "entities"
    while held in docs.columns:
        held += "_"
    value, found = F.col(text), F.col(held)

    def distinct(entity: Column) -> Column:
        usual = surrogate(entity, key)
        return F.when(F.lower(entity).isin(moved), surrogate(entity, key + "/2")).otherwise(usual) if moved else usual

    new = F.transform(found, distinct)
    between = F.split(value, ANY, -1)
    replaced = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    may_hold = value.rlike(SIGN) | value.rlike(NAME_START)
    return (docs.withColumn(held, F.when(may_hold, F.regexp_extract_all(value, F.lit(ANY), F.lit(0))))
            .withColumn(text, F.when(F.size(found) > 0, replaced).otherwise(value)).drop(held))


def entity_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``entity, surrogate`` of every distinct entity; entities count as one where only capitals differ."""
    value = F.col(text)
    found = (docs.where(value.rlike(SIGN) | value.rlike(NAME_START))
             .select(F.explode(F.regexp_extract_all(value, F.lit(ANY), F.lit(0))).alias("entity")).distinct())
    return found.select(F.lower("entity").alias("entity"), F.lower(surrogate(F.col("entity"), key)).alias("surrogate")).distinct()


def surrogate_collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Surrogates that would stand for more than one entity of ``docs``: ``surrogate, entities``; none are expected."""
    return (entity_surrogates(docs, key, text).groupBy("surrogate").agg(F.count("*").alias("entities"))
            .where("entities > 1"))


def clashing_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Entities whose surrogate also stands for a smaller one; surrogates are one-to-one by design, so hardly any."""
    pairs = entity_surrogates(docs, key, text)
    first = pairs.groupBy("surrogate").agg(F.min("entity").alias("first"), F.count("*").alias("n")).where("n > 1")
    return pairs.join(first, "surrogate").where(F.col("entity") != F.col("first")).select("entity").distinct()
