"""Replace personal data and secrets in texts by keyed surrogates of the same kind."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coastharm.llm.tables import written

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
#: A name and password before the host of a web address.
LOGIN = r"://[^\s/@:]{1,64}+:[^\s/@]{1,256}+(?=@)"
KEY_BLOCK = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
#: Keys that services mark by their first letters.
MARKED_KEY = r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,200}+|[sr]k_live_[A-Za-z0-9]{16,100}+)(?![A-Za-z0-9])"
#: Bank account numbers of 15 to 34 characters, also in groups of four; their check digits are tested.
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
ADDRESS6 = (
    r"(?<![0-9A-Za-z:.])(?=[0-9A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"
)
#: A secret's name, also within a longer one, and what parts it from its value.
NAMED = r"(?=[pstaPSTA])(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key)(?:[A-Z_-][A-Za-z0-9_-]{0,60}+)?"
GIVEN = rf"{NAMED}[\"']?[ \t]{{0,3}}(?::=|=>|[=:])[ \t]{{0,3}}(?:(?:Bearer|Basic) )?"
#: The value up to its closing quote or white space.  Without an equals sign or colon it has eight characters and a digit.
SECRET = (
    rf"{GIVEN}(?:\"(?=[^\"\n]*[\p{{L}}\p{{N}}])[^\"\n]{{4,}}+\"|'(?=[^'\n]*[\p{{L}}\p{{N}}])[^'\n]{{4,}}+'|[\"']?(?=[^\s\"']*[\p{{L}}\p{{N}}])[^\s\"']\S{{3,}})"
    rf"|{NAMED}[ \"']{{1,5}}(?=[^\s\"']*[0-9])[^\s\"']{{8,}}"
)
#: Long hexadecimal strings of letters and digits.
HEXADECIMAL = r"(?<![A-Za-z0-9])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![A-Za-z0-9])"
GAP = r"[^\p{L}\p{N}\n]{0,5}"
PHONE = rf"(?<![\p{{L}}\p{{N}}])(?:\+[0-9]{{1,3}}{GAP})?(?:\([0-9]{{3}}\){GAP}|[0-9]{{3}}[-. ])[0-9]{{3}}[-. ][0-9]{{4}}(?![0-9])"
#: A plus sign or 00 and 8 to 15 digits in any grouping; countries with one length of number end at it.
_NEXT = r"[ ()./\u00A0\u202F-]{0,3}[0-9]"
INTERNATIONAL = rf"(?:\+|(?<![\p{{L}}\p{{N}}])00[ ]?)\(?(?:1(?:{_NEXT}){{10}}|3[34](?:{_NEXT}){{9}}|[1-9](?:{_NEXT}){{7,14}})(?![0-9])"
#: French, Spanish and German numbers as written within their countries; round millions are amounts.
NATIONAL = (
    r"(?<![\p{L}\p{N}]|[0-9][-./])(?:0[1-9](?:[ .\u00A0\u202F-]?[0-9]{2}){4}"
    r"|(?![0-9]{3} ?000 ?000)[6-9][0-9]{2}(?:(?:[ -]?[0-9]{3}){2}|(?:[ -]?[0-9]{2}){3})|[89][0-9][ -][0-9]{3}[ -][0-9]{2}[ -][0-9]{2}"
    r"|\(?0[1-9][0-9]{1,3}\)?[ /-]{0,3}[0-9]{2}(?:[ -]?[0-9]){3,8})(?![0-9])"
)
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{BYTE}\.){{3}}{BYTE}(?![0-9]|\.[0-9])"
#: How card numbers are written, the most telling ways first; the last is any grouping.
CARDS = (
    r"(?:[0-9]{4}[ -]){3}[0-9]{4}",
    r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    r"[0-9]{13,19}",
    r"(?:[0-9]{4}[ -]){4}[0-9]{3}",
    r"(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}",
)
#: Neighbouring numbers with all between them, and a letter right before.  They end before an e-mail address or a
#: hexadecimal string; ``numbers_in`` tells which cards, phones and addresses they hold.
NUMBERS = r"\p{L}?[+(.]{0,2}[0-9][^\p{L}\n@]{5,}(?<=[0-9])(?![0-9]|[A-Za-z0-9._%+-]{0,64}+@|[0-9A-Fa-f]{16})"
#: Titles that tell a person's gender, and the name after them.
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)"
#: A name with inner capitals, hyphens and apostrophes, and the small words and initials that may stand before one.
#: Its loops never go back, so that a name of any length takes no stack.
NAME = r"\p{Lu}[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+|\p{Lu}['’]\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]*+)*+"
BEFORE_NAME = r"(?:(?:von|vom|van|zu|zur|der|den|de|del|du|des|di|da|la|las|le|los|y) |d['’]|\p{Lu}\. ?){0,4}"
PERSON = rf"(?<![\p{{L}}\p{{N}}])(?:{MALE}|{FEMALE})\.? {BEFORE_NAME}(?:{NAME})(?: {BEFORE_NAME}(?:{NAME})){{0,3}}"
TITLE = rf"^(?:{MALE}|{FEMALE})\.? "
ANY = "|".join((KEY_BLOCK, LOGIN, EMAIL, SECRET, MARKED_KEY, HEXADECIMAL, PERSON, ACCOUNT, ADDRESS6, NUMBERS))

#: First digits of payment card numbers.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
#: Syllables for made-up names, by script.
CONSONANTS = {"latin": "bdfghjklmnprstvz", "cyrillic": "бвгджзклмнпрстфх"}
VOWELS = {"latin": "aeio", "cyrillic": "аеио"}


def valid_number(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _digits(digest: Column, first: int = 1) -> Column:
    """18 decimal digits from part of a hexadecimal digest."""
    return F.lpad(F.conv(F.substring(digest, first, 15), 16, 10), 18, "0")


def _disguised(text: Column, digest: Column) -> Column:
    """Every letter and digit replaced by another of its sort; the rest stays."""
    chosen = lambda letters, i: F.substring(
        F.lit(letters), (F.conv(F.substr(digest, i * 2 % 63 + 1, F.lit(2)), 16, 10).cast("int") + i) % len(letters) + 1, F.lit(1)
    )
    change = lambda c, i: (
        F.when(c.rlike("[0-9]"), chosen("0123456789", i))
        .when(c.rlike(r"\p{Lu}"), chosen("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
        .when(c.rlike(r"\p{L}"), chosen("abcdefghijklmnopqrstuvwxyz", i))
        .otherwise(c)
    )
    return F.array_join(F.transform(F.split(text, ""), change), "")


def _name(kind: Column, canon: Column, digest: Column, attempt: int) -> Column:
    def spell(script: str) -> Column:
        letter = lambda letters, at: F.substring(F.lit(letters), F.conv(F.substring(digest, at, 1), 16, 10).cast("int") % len(letters) + 1, F.lit(1))
        syllables = [x for i in range(3 + attempt) for x in (letter(CONSONANTS[script], 2 * i + 1), letter(VOWELS[script], 2 * i + 2))]
        last = CONSONANTS[script][9]
        female, male = VOWELS[script][0], VOWELS[script][3] + last
        return F.concat(*syllables, F.lit(last), F.when(kind == "female", female).when(kind == "male", male).otherwise(""))

    return F.when(canon.rlike(r"\p{IsCyrillic}"), spell("cyrillic")).otherwise(spell("latin"))


def valid_account(text: Column) -> Column:
    """Whether the check digits of a bank account number are right."""
    turned = F.concat(F.substr(text, F.lit(5)), F.substring(text, 1, 4))
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda total, c: (total * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return rest == 1


def surrogate(kind: Column, canon: Column, digest: Column, attempt: int) -> Column:
    """The ``attempt``-th surrogate of an entity, from its keyed digest."""
    length = F.char_length(canon)
    kept = F.greatest(length - 8, F.lit(2))  # a phone number's country or area
    body = F.concat(F.regexp_extract(canon, ISSUERS, 0), _digits(digest), _digits(digest, 20))
    card = lambda check: F.concat(F.substr(body, F.lit(1), length - 1), check)
    byte = lambda at, low, many: (F.conv(F.substring(digest, at, 4), 16, 10).cast("int") % many + low).cast("string")
    hexadecimal = F.substr(F.concat(digest, F.sha2(digest, 256), F.sha2(F.reverse(digest), 256)), F.lit(1), length)
    return (
        F.when(kind == "email", F.concat(_disguised(F.regexp_replace(canon, r"\.[^.]*$", ""), digest), F.lit(".example")))
        .when(kind == "secret", F.when(canon.rlike("^[0-9a-f]{8,192}$"), hexadecimal).otherwise(F.concat(_disguised(canon, digest), F.substring(digest, 1, attempt))))
        .when(
            kind == "phone",
            F.when(canon.rlike("^1?[2-9][0-9]{9}$"), F.concat(F.substr(canon, F.lit(1), length - 10), byte(1, 2, 8), F.substring(_digits(digest, 5), 10, 9)))
            .otherwise(F.concat(F.substr(canon, F.lit(1), kept), F.substr(_digits(digest, 5), F.lit(19) - length + kept, length - kept))),
        )
        .when(kind == "address6", F.concat(F.lit("2001:db8:"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.substr(digest, i * 4 + 1, F.lit(4))), ":")))
        .when(kind == "account", _disguised(canon, digest))
        .when(kind == "address", F.concat_ws(".", byte(1, 1, 223), byte(5, 0, 256), byte(9, 0, 256), byte(13, 1, 254)))
        .when(
            kind == "card",
            F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: card(d.cast("string"))), valid_number), F.lit(0)),
        )
        .otherwise(_name(kind, canon, digest, attempt))
    )


def _part(kind: str | Column | None, canon: Column, own: Column) -> Column:
    kind = kind if isinstance(kind, Column) else F.lit(kind).cast("string")
    return F.struct(kind.alias("kind"), canon.alias("canon"), own.alias("own"))


def _cut(text: Column, pattern: str | Column, between: Callable[[Column], Column], match: Callable[[Column], Column]) -> Column:
    """The parts that ``between`` and ``match`` make of a text's matches and of what is between them, in order."""
    pattern = pattern if isinstance(pattern, Column) else F.lit(pattern)
    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, found: F.concat(between(gap), F.array(match(found)))
    )
    return F.filter(F.flatten(parts), lambda part: part["own"].isNotNull())


def _kept(text: Column) -> Column:
    return F.array(_part(None, F.lit(None).cast("string"), text))


def _digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def numbers_in(text: Column) -> Column:
    """Parts of neighbouring numbers: those that pass the card check first, then phones and addresses in the rest."""
    ways = [F.regexp_extract_all(text, F.lit(rf"(?<![0-9])(?=({way})(?![0-9]))"), F.lit(1)) for way in CARDS]
    cards = F.filter(F.concat(*ways), lambda x: valid_number(_digits_of(x)) & _digits_of(x).rlike(ISSUERS))
    card = F.when(F.size(cards) > 0, F.concat(F.lit("(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])"))).otherwise("(?!)")
    is_address = lambda x: x.rlike(f"^{ADDRESS}$")
    other = lambda x: _part(F.when(is_address(x), "address").otherwise("phone"), F.when(is_address(x), x).otherwise(_digits_of(x)), x)
    return _cut(text, card, lambda gap: _cut(gap, f"{ADDRESS}|{PHONE}|{INTERNATIONAL}|{NATIONAL}", _kept, other), lambda x: _part("card", _digits_of(x), x))


def secret_in(text: Column) -> Column:
    """Parts of a secret with its name: the value without quotes and the punctuation after it."""
    name = F.regexp_extract(text, rf"^(?:{GIVEN}|{NAMED}[ \"']{{1,5}})[\"']?", 0)
    rest = F.substr(text, F.char_length(name) + 1)
    value = F.regexp_replace(rest, r"[^\p{L}\p{N}]+$", "")
    return F.concat(_kept(name), F.array(_secret(value)), _kept(F.substr(rest, F.char_length(value) + 1)))


def key_block_in(text: Column) -> Column:
    """Parts of a private key between its first and last line."""
    head, foot = F.regexp_extract(text, "^-----[A-Z ]+-----", 0), F.regexp_extract(text, "-----[A-Z ]+-----$", 0)
    body = F.substr(text, F.char_length(head) + 1, F.char_length(text) - F.char_length(head) - F.char_length(foot))
    return F.concat(_kept(head), F.array(_secret(body)), _kept(foot))


def _secret(value: Column) -> Column:
    return _part("secret", F.when(value.rlike("^[0-9A-F]+$"), F.lower(value)).otherwise(value), value)


def people_in(text: Column) -> Column:
    """Parts of a title and the names after it; a family name stays the same for everyone who bears it."""
    title = F.regexp_extract(text, TITLE, 0)
    names = F.substr(text, F.char_length(title) + 1)
    gender = F.when(text.rlike(f"^{FEMALE}"), "female").otherwise("male")
    parts = _cut(names, NAME, _kept, lambda name: _part(gender, F.lower(name), name))
    last = F.size(F.regexp_extract_all(names, F.lit(NAME), F.lit(0))) * 2 - 1
    family = lambda part, i: F.when(i == last, _part("family", part["canon"], part["own"])).otherwise(part)
    return F.concat(_kept(title), F.transform(parts, family))


def known_names(entities: Column) -> Column:
    """``kind<tab>name`` for the names of all titled people among a text's entities, also in capitals; longer names first."""
    people = F.filter(entities, lambda x: x.rlike(f"^(?:{PERSON})$"))
    names = F.filter(F.flatten(F.transform(people, people_in)), lambda part: part["kind"].isNotNull())
    tagged = lambda part: F.array(F.concat_ws("\t", part["kind"], part["own"]), F.concat_ws("\t", part["kind"], F.upper(part["own"])))
    return F.array_distinct(F.flatten(F.transform(names, tagged)))


def with_mentions(names: Column) -> Column:
    """The pattern of all entities and, for a text with titled people, of their names alone."""
    alone = F.array_join(F.sort_array(F.transform(names, lambda x: F.substring_index(x, "\t", -1)), asc=False), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), alone, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ANY)


def parts_of(entity: Column) -> Column:
    """(kind, canon, own) for each part of an entity, in order; canon is alike however it is written.

    Parts without a kind stay as they are.  A name alone has its kind and a tab before it.
    """
    whole = lambda pattern: entity.rlike(f"^(?:{pattern})$")
    mention = F.substring_index(entity, "\t", -1)
    plain = F.replace(entity, F.lit(" "), F.lit(""))
    return (
        F.when(entity.rlike("^(?:male|female|family)\t"), F.array(_part(F.substring_index(entity, "\t", 1), F.lower(mention), mention)))
        .when(entity.startswith("-----BEGIN"), key_block_in(entity))
        .when(entity.startswith("://"), F.concat(_kept(F.lit("://")), F.array(_secret(F.substr(entity, F.lit(4))))))
        .when(whole(EMAIL), F.array(_part("email", F.lower(entity), entity)))
        .when(whole(MARKED_KEY), F.array(_secret(entity)))
        .when(whole(ACCOUNT) & valid_account(plain), F.array(_part("account", plain, entity)))
        .when(whole(ADDRESS6), F.array(_part("address6", F.lower(entity), entity)))
        .when(whole(HEXADECIMAL), F.array(_secret(entity)))
        .when(whole(PERSON), people_in(entity))
        .when(whole(NUMBERS) | whole(ACCOUNT), numbers_in(entity))
        .otherwise(secret_in(entity))
    )


def assign(known: DataFrame, key: str) -> DataFrame:
    """Give each (kind, canon) a surrogate that no other one has and that is no real entity.

    Of entities with one surrogate, the first in order keeps it and the others try
    their next one, as does an entity whose surrogate occurs in the corpus.
    """
    waiting, settled, attempt = known, None, 0
    while True:
        # A column of its own: within the surrogate it would be worked out again for every character.
        digest = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(attempt), "kind", "canon"), 256)
        tried = written(waiting.withColumn("digest", digest), "digests").withColumn("surrogate", surrogate(F.col("kind"), F.col("canon"), F.col("digest"), attempt))
        firsts = tried.groupBy("kind", "surrogate").agg(F.min("canon").alias("canon"))
        taken = known.select("kind", F.col("canon").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "surrogate"))
        good = written(firsts.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "canon", "surrogate"), "surrogates")
        settled = good if settled is None else settled.unionByName(good)
        waiting = written(waiting.join(good, ["kind", "canon"], "left_anti"), "waiting")
        if waiting.isEmpty():
            return settled
        attempt += 1


def rendered(kind: Column, own: Column, surrogate: Column) -> Column:
    """The surrogate written as the entity was: with its punctuation, or its letters' case."""
    place = lambda i: F.char_length(F.regexp_replace(F.substr(own, F.lit(1), i + 1), "[^0-9]", ""))
    punctuated = F.array_join(
        F.transform(F.split(own, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(surrogate, place(i), F.lit(1))).otherwise(c)), ""
    )
    return (
        F.when(kind.isin("phone", "card"), punctuated)
        .when((kind == "account") & own.contains(" "), F.regexp_replace(surrogate, "(.{4})(?=.)", "$1 "))
        .when(kind.isin("male", "female", "family"), F.when(own == F.upper(own), F.upper(surrogate)).otherwise(F.initcap(surrogate)))
        .when((kind == "secret") & own.rlike("^[0-9A-F]+$"), F.upper(surrogate))
        .otherwise(surrogate)
    )


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Documents with each detected entity replaced, and n_replaced.

    Detected are e-mail and IP addresses, phone, payment card and bank account
    numbers, secrets, private keys, logins in web addresses, and names after a
    title, with their other mentions in the text.  The same entity gets the same surrogate
    throughout, whatever its punctuation or case, and different ones get
    different ones.  The surrogate keeps the type and format: card numbers pass
    their check, addresses are valid (mail ones under the reserved ``.example``),
    and names match gender and script.

    All columns are kept; a column called n_replaced is overwritten.  Texts
    without entities, also NULL and empty ones, stay as they are, and equal texts
    are replaced alike.
    """
    text_id = [F.xxhash64("text").alias("_one"), F.xxhash64(F.lit(1), "text").alias("_two")]
    ids = ["_one", "_two"]
    tagged = lambda entity: F.coalesce(F.get(F.filter("names", lambda x: F.substring_index(x, "\t", -1) == entity), F.lit(0)), entity)
    again = F.transform(F.regexp_extract_all("text", with_mentions(F.col("names")), F.lit(0)), tagged)
    found = written(
        documents.select(*text_id, "text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("entities"))
        .select(*ids, "text", "entities", known_names(F.col("entities")).alias("names"))
        .select(*ids, "names", F.when(F.size("names") > 0, again).otherwise(F.col("entities")).alias("entities")),
        "entities",
    )
    found = found.where("size(entities) > 0")
    entities = found.select(F.explode("entities").alias("entity")).distinct()
    parts = written(
        entities.select("entity", F.posexplode(parts_of(F.col("entity"))).alias("at", "part")).select("entity", "at", "part.*"), "parts"
    )
    surrogates = assign(parts.where("kind is not null").select("kind", "canon").distinct(), key)
    of_person = F.col("kind").isin("male", "female", "family")
    new = (
        parts.join(surrogates, ["kind", "canon"], "left")
        .withColumn("new", F.coalesce(rendered(F.col("kind"), F.col("own"), F.col("surrogate")), "own"))
        .groupBy("entity")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "new"))).alias("new"),
            (F.count_if(F.col("kind").isNotNull() & ~of_person) + F.max(F.coalesce(of_person, F.lit(False)).cast("int"))).alias("many"),
        )
        .where("many > 0")
        .select("entity", "many", F.array_join(F.transform("new", lambda x: x["new"]), "").alias("new"))
    )
    fillings = (
        found.groupBy(*ids)
        .agg(F.first(F.struct("entities", "names")).alias("one"))
        .select(*ids, "one.names", F.posexplode("one.entities").alias("at", "entity"))
        .join(new, "entity", "left")
        .groupBy(*ids)
        .agg(
            F.transform(F.sort_array(F.collect_list(F.struct("at", F.coalesce("new", "entity").alias("new")))), lambda x: x["new"]).alias("_new"),
            F.sum("many").alias("_many"),
            F.first("names").alias("_names"),
        )
        .where("_many > 0")
    )
    between = F.split("row.text", with_mentions(F.col("_names")), -1)
    text = F.array_join(F.flatten(F.zip_with(between, "_new", lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    names = [c for c in documents.columns if c != "n_replaced"]
    return (
        documents.select(F.struct(*names).alias("row"), *text_id)
        .join(fillings, ids, "left")
        .select(
            *[F.when(F.col("_many") > 0, text).otherwise(F.col("row.text")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names],
            F.coalesce("_many", F.lit(0)).alias("n_replaced"),
        )
    )


def surrogate_key() -> str:
    """The key in ``SURROGATE_KEY``, or else a new one that nobody knows.

    Whoever has the key can tell which surrogate stands for a guessed entity.  Runs
    with one key give one entity the same surrogate.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), surrogate_key())
