"""Surrogates for personal data, with DataFrame functions alone.

Every detected entity is replaced by one of the same type and format that follows
from a secret key and the entity itself.  The same entity gets the same surrogate in
every document, without a table of entities.  Names are found by a title or by words that introduce them; where the same text
has a name's words without it, they get the same surrogates.  Numbers are permuted, so two of them never get
one surrogate; for names, addresses and secrets the distinct surrogates are counted against
the distinct entities, and all are drawn anew and longer until none coincide.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.html_text import STOP_WORDS

MALE = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "Ông", "господин", "Господин", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Doña", "Bà", "госпожа", "Госпожа", "г-жа")
#: Titles that tell no gender.
NEUTRAL = ("Dr", "Prof", "Professor", "Doctor")
#: Words before a name that has no title.
NAMED = ("My name is", "my name is", "Name:", "Signed by", "signed by", "Patient:", "Kind regards,", "Best regards,", "Yours sincerely,")

#: Small words inside names; they stay as they are.
PARTICLES = ("af", "al", "av", "bin", "bint", "da", "das", "de", "degli", "dei", "del", "della", "den", "der", "di", "do", "dos", "du", "e", "el",
             "ibn", "la", "las", "le", "los", "ter", "ten", "van", "von", "y", "zu", "zum", "zur")

#: A capitalised word, without the 's of a possessive; initials, with a full stop or before such a word; then a whole name.
_WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{L})(?!s(?!\p{L})))++"
_INITIALS = rf"(?:\p{{Lu}}\p{{M}}*+\.-?)++|\p{{Lu}}(?= (?:\p{{Lu}} ){{0,3}}{_WORD})"
_PART = rf"(?:{_WORD}|{_INITIALS})"
_NAME = rf"{_PART}(?: (?:(?:{'|'.join(PARTICLES)}) ){{0,3}}{_PART})*+"
_SECRET = r"[^\s\"',;]{4,}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is detected; of several at one place the first is taken.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){1,8}",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|(?=[a-fA-F]{0,63}\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+))\b"
              # the first condition is quick and fails at most places
              r"|(?<=[=:\s\"'])(?<=[=:][\s\"']{0,4})(?:"
              rf"(?<=\b(?i:password|passwd|pwd|api_key)[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?){_SECRET}"
              rf"|(?<=\b(?i:secret)[\"']?\s{{0,3}}[=:](?:\s{{0,3}}[\"'])?){_SECRET}"
              rf"|(?<=\b(?i:secret)\s{{0,3}}[=:]\s{{1,3}})(?=\S*\d){_SECRET})",  # without a digit it may be a plain sentence
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,4})?\b(?<=\d.{0,6})",
    "birth": r"(?=\d)(?<=\b(?:(?i:born|birth|dob|birthday)(?: on| is)?|geboren am|née? le|nacid[oa] el)[: ]{1,2})(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
    "street": r"(?<![\p{L}\d.,])\d{1,5} (?:\p{Lu}\p{L}++ ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd)\b"
              r"|(?<![\p{L}\d])\p{Lu}\p{L}{2,40}(?:straße|strasse|weg|gasse) \d{1,4}\b",
    "phone": r"(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])|(?<![\d.,+-])(?<![\d] )0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}(?![ .,-]?\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    "number": r"(?<![\d.])(?:\d{4}[ -]?){3}\d{4}(?![\d.]\d)(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "name": rf"(?<![\p{{L}}\d])(?:{'|'.join(MALE + FEMALE + NEUTRAL)})\.? (?:(?:{'|'.join(PARTICLES)}) ){{0,3}}{_NAME}",
    "person": rf"(?=\p{{Lu}})(?<=(?:{'|'.join(NAMED)})\s{{1,3}}){_NAME}",
}
#: Of kinds that are found by the words before them: what they look like alone.
ALONE = {"birth": r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}", "person": _NAME}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Letters that the sixteen digits of a hash stand for, by script: consonants, then vowels.
LETTERS = {"Latin": ("bdfghjklmnprstvz", "aeiouaeiouaeioua"), "Cyrillic": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа"),
           "Greek": ("βγδζθκλμνξπρστφχ", "αεηιοαεηιοαεηιοα")}
_HEX = "0123456789abcdef"


class Surrogates:
    """Surrogates under one key; a later ``attempt`` draws other and longer ones."""

    def __init__(self, key: str, attempt: int = 0):
        self.key, self.attempt = key, attempt

    def _hash(self, kind: str, value: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(self.key), F.lit(f"{kind}{self.attempt}"), value.cast("string")), 256)

    def _shift(self, kind: str, value: Column, by: Column, size: Column) -> Column:
        return (value + F.conv(F.substring(self._hash(kind, by), 1, 14), 16, 10).cast("long")) % size

    def _permute(self, kind: str, left: Column, right: Column, n_left: Column, n_right: Column) -> tuple[Column, Column]:
        """A keyed permutation of the pairs of numbers below n_left and n_right."""
        for k in range(2):
            right = self._shift(f"{kind}r{k}", right, left, n_right)
            left = self._shift(f"{kind}l{k}", left, right, n_left)
        return left, right

    def digits(self, kind: str, value: Column) -> Column:
        """The value with its digits permuted and everything else in place."""
        plain = F.regexp_replace(value, r"\D", "")
        size = F.length(plain)
        n_left = F.floor(size / 2).cast("int")
        n_right = size - n_left
        powers = [F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (n_left, n_right)]
        first = F.coalesce(F.left(plain, n_left).try_cast("long"), F.lit(0))  # of a single digit nothing is on the left
        left, right = self._permute(kind, first, F.right(plain, n_right).try_cast("long"), *powers)
        new = F.concat(F.lpad(left.cast("string"), n_left, F.lit("0")), F.lpad(right.cast("string"), n_right, F.lit("0")))
        start = F.struct(new.alias("rest"), F.lit("").alias("out"))
        step = lambda a, c: F.when(c.rlike(r"^\d$"), F.struct(
            F.substr(a["rest"], F.lit(2)).alias("rest"), F.concat(a["out"], F.left(a["rest"], F.lit(1))).alias("out"))).otherwise(
            F.struct(a["rest"].alias("rest"), F.concat(a["out"], c).alias("out")))
        return F.aggregate(F.split(value, ""), start, step, lambda a: a["out"])

    def phone(self, value: Column) -> Column:
        country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
        return F.concat(country, self.digits("phone", F.substr(value, F.length(country) + 1)))

    def address(self, value: Column) -> Column:
        part = F.split(value, r"\.")
        number = [F.get(part, F.lit(k)).cast("long") for k in range(4)]
        size = F.lit(65_536)
        halves = self._permute("address", number[0] * 256 + number[1], number[2] * 256 + number[3], size, size)
        return F.concat_ws(".", *[x for h in halves for x in (F.floor(h / 256).cast("string"), (h % 256).cast("string"))])

    def secret(self, value: Column) -> Column:
        """As many characters; letters stay in one case where the secret has one."""
        stream = F.repeat(F.concat(self._hash("secret", value), self._hash("secret-more", value)), F.ceil(F.length(value) / 128).cast("int"))
        prefix = F.regexp_extract(value, "^AKIA", 0)
        new = F.concat(prefix, F.left(stream, F.length(value) - F.length(prefix)))
        return F.when(value == F.upper(value), F.upper(new)).otherwise(new)

    def street(self, value: Column) -> Column:
        """Another house number and street; the word for a street stays."""
        number, ending = F.regexp_extract(value, r"\d+", 0), F.regexp_extract(value, r"(straße|strasse|weg|gasse) \d+$", 1)
        named = F.trim(F.regexp_replace(value, r"^\d+ | \S+$", ""))
        new = F.initcap(self._word("street", F.lower(named), "Latin", 3))
        number = self.digits("house", number)
        return F.when(ending != "", F.concat(new, ending, F.lit(" "), number)).otherwise(F.concat_ws(" ", number, new, F.substring_index(value, " ", -1)))

    def email(self, value: Column) -> Column:
        """Local part and domain get surrogates of their own, so that addresses of one domain still share it."""
        lower = F.lower(value)
        user, domain = F.substring_index(lower, "@", 1), F.substring_index(lower, "@", -1)
        new = F.concat(self._word("user", user, "Latin", 6), F.lit("@"), self._word("domain", domain, "Latin", 5), F.lit("."),
                       F.substring_index(domain, ".", -1))
        return F.when(value == F.upper(value), F.upper(new)).otherwise(new)

    def _word(self, kind: str, value: Column, script: str, syllables: int) -> Column:
        consonants, vowels = LETTERS[script]
        code = self._hash(kind, value)
        return F.concat(*[F.translate(F.substring(code, k + 1, 1), _HEX, vowels if k % 2 else consonants)
                          for k in range(2 * (syllables + self.attempt))])

    def _initials(self, value: Column) -> Column:
        """Each capital letter as another of its alphabet; two letters never get the same."""
        alphabets = defaultdict(list)
        for c in map(chr, range(0x2000)):
            if c.isupper() and c.lower().upper() == c and len(c.lower()) == 1:
                alphabets[unicodedata.name(c).split()[0], c.isascii()].append(c)
        old = new = ""
        for letters in alphabets.values():
            letters.sort(key=lambda c: hashlib.sha256(f"{self.key}\x1finitial{self.attempt}\x1f{c}".encode()).digest())
            old, new = old + "".join(letters), new + "".join(letters[1:] + letters[:1])
        return F.translate(value, old, new)

    def name(self, value: Column) -> Column:
        """Title and particles kept; given names end by the title's gender, the last name has one form; script and case are matched."""
        return F.concat_ws(" ", F.substring_index(value, " ", 1), F.array_join(F.transform(self.name_words(value), lambda w: w["new"]), " "))

    def name_words(self, value: Column) -> Column:
        """The words after the title, each as ``old`` and ``new``."""
        words = F.split(value, " ")
        title = F.get(words, F.lit(0))
        title = F.regexp_replace(title, r"\.$", "")
        female = title.isin(*FEMALE) | title.isin(*NEUTRAL) & F.get(words, F.lit(1)).endswith("a")

        def of(word: Column, place: Column) -> Column:
            last = place == F.size(words) - 2
            lower = F.lower(word)
            new = F.lit(None).cast("string")
            for script, male, woman in (("Latin", "n", "na"), ("Greek", "ς", "α"), ("Cyrillic", "н", "на")):
                given = F.concat(self._word("given", lower, script, 3), F.when(female, F.lit(woman)).otherwise(F.lit(male)))
                new = F.when(word.rlike(rf"\p{{Is{script}}}"), F.when(last, self._word("family", lower, script, 4)).otherwise(given)).otherwise(new)
            new = F.coalesce(new, self._word("family", lower, "Latin", 4))
            cased = F.when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new))
            new = F.when(word == lower, word).when(word.rlike(r"^\p{Lu}\p{M}*(?:\.|$)"), self._initials(word)).otherwise(cased)
            return F.struct(word.alias("old"), new.alias("new"))

        return F.transform(F.slice(words, F.lit(2), F.size(words)), of)

    def mentions(self, found: Column) -> Column:
        """Words by which a text may mention the people among its entities again, each as ``old`` and ``new``, longer before shorter.

        Initials, particles and frequent short words of a language tell of nobody.
        """
        names = F.transform(F.filter(found, lambda e: e.rlike(rf"^(?:{PATTERNS['name']}|{_NAME})$")),
                            lambda e: F.when(e.rlike(rf"^(?:{PATTERNS['name']})$"), e).otherwise(F.concat(F.lit("Dr "), e)))
        words = F.filter(F.flatten(F.transform(names, self.name_words)), lambda w: w["old"].rlike(r"^\p{Lu}[^.]")
                         & ~F.lower(w["old"]).isin(*sorted(STOP_WORDS.union(PARTICLES))))
        upper = F.transform(words, lambda w: F.struct(F.upper(w["old"]).alias("old"), F.upper(w["new"]).alias("new")))
        capital = F.transform(words, lambda w: F.struct(F.initcap(w["old"]).alias("old"), F.initcap(w["new"]).alias("new")))
        return F.reverse(F.array_sort(F.array_distinct(F.concat(words, upper, capital))))

    def of(self, entity: Column) -> Column:
        """Surrogate of one entity found by :data:`ENTITY`."""
        whole = {kind: entity.rlike(rf"^(?:{pattern})$") for kind, pattern in (PATTERNS | ALONE).items() if kind != "secret"}
        untitled = F.substr(self.name(F.concat(F.lit("Dr "), entity)), F.lit(4))
        return (F.when(whole["email"], self.email(entity)).when(whole["phone"], self.phone(entity))
                .when(whole["number"], self.digits("number", entity)).when(whole["address"], self.address(entity))
                .when(whole["account"] | whole["birth"], self.digits("account", entity)).when(whole["street"], self.street(entity))
                .when(whole["name"], self.name(entity)).when(whole["person"], untitled).otherwise(self.secret(entity)))


def entities(text: Column) -> Column:
    """Personal data in a text, in order; none for null.

    Every entity has a title or one of a few characters.  Most texts have neither, and
    plain search passes over them much faster than the patterns do.
    """
    likely = text.rlike(r"[\d@=:]")
    for mark in ("AKIA", *MALE, *FEMALE, *NEUTRAL, *NAMED):
        likely = likely | text.contains(mark)
    return F.when(likely, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def find_surrogates(docs: DataFrame, key: str, text: str = "text") -> Surrogates:
    """The first attempt under which different entities of all documents get different surrogates.

    Entities that differ in upper and lower case alone count as the same.
    """
    found = docs.select(F.explode(entities(F.col(text).cast("string"))).alias("entity")).distinct()
    attempt = 0
    while True:
        chosen = Surrogates(key, attempt)
        pairs = found.select(F.lower("entity").alias("entity"), F.lower(chosen.of(F.col("entity"))).alias("surrogate"))
        clashes = pairs.groupBy("surrogate").agg(F.min("entity").alias("a"), F.max("entity").alias("b")).where("a <> b")
        if clashes.isEmpty():
            return chosen
        attempt += 1


def replace_mentions(part: Column, known: Column) -> Column:
    """A part of a text with ``known`` words replaced, as ``text``, and their number, as ``n``."""
    old = F.transform(known, lambda w: w["old"])
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\d])(?:"), F.array_join(old, "|"), F.lit(r")(?![\p{L}\p{M}\d])"))
    found = F.regexp_extract_all(part, pattern, F.lit(0))
    rest = F.split(part, pattern, F.lit(-1))
    new = F.transform(found, lambda w: F.get(known, (F.array_position(old, w) - 1).cast("int"))["new"])
    joined = F.zip_with(new, F.slice(rest, F.lit(2), F.size(found)), lambda a, b: F.concat(a, b))
    return F.when(F.size(known) > 0, F.struct(F.concat(F.get(rest, F.lit(0)), F.array_join(joined, "")).alias("text"), F.size(found).alias("n"))).otherwise(
        F.struct(part.alias("text"), F.lit(0).alias("n")))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in place of personal data, and their number in column ``count``.

    Null texts stay null with count 0; texts without personal data stay as they are.
    """
    chosen = find_surrogates(docs, key, text)
    whole = F.col(text).cast("string")
    some = F.size("__entities") > 0
    parts = F.transform(F.split(whole, ENTITY, -1), lambda p: replace_mentions(p, F.col("__known")))
    texts = F.transform(F.col("__parts"), lambda p: p["text"])
    joined = F.zip_with(F.transform(F.col("__entities"), chosen.of), F.slice(texts, F.lit(2), F.size("__entities")),
                        lambda new, rest: F.concat(new, rest))
    mentioned = F.aggregate("__parts", F.lit(0), lambda n, p: n + p["n"])
    return (docs.withColumn("__entities", entities(whole))
            .withColumn("__known", F.when(some, chosen.mentions(F.col("__entities"))))
            .withColumn("__parts", F.when(some, parts))
            .withColumn(text, F.when(some, F.concat(F.get(texts, F.lit(0)), F.array_join(joined, ""))).otherwise(whole))
            .withColumn(count, (F.size("__entities") + F.coalesce(mentioned, F.lit(0))).cast("long")).drop("__entities", "__known", "__parts"))
