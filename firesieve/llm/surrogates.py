"""Personal data replaced by keyed surrogates of the same kind.

E-mail addresses, phone, card and IBAN numbers, IPv4 addresses, and names after
a form of address are found by patterns.  A name found in a text is also replaced
where the same text has it without a form of address.  Each distinct entity gets
one surrogate for the whole corpus, derived from a secret key: a person named twice
stays one person, two persons stay two.  Surrogates keep the entity's format,
letter case, script and, for names, the gender that the forms of address show.
An initial becomes another initial; with so few letters, two can become the same.
All steps are DataFrame operations.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import free_name, store
from firesieve.sources.tables import read_table

MALE = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "Госпожа")
NEUTRAL = ("Dr", "Prof")
# In lower case, "miss" is a verb.
ADDRESS = "|".join((*MALE, *FEMALE, *NEUTRAL)).replace("Miss", "(?-i:M(?:iss|ISS))")

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*+\.)+[A-Za-z]{2,}"
IBAN = r"(?<![\p{L}0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9])"
IPV4 = r"(?<![\p{L}0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[\p{L}0-9])"
CARD = r"(?<![\p{L}0-9])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}0-9])"
PHONE = (r"(?<![\p{L}0-9+])\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![\p{L}0-9])"
         r"|(?<![\p{L}0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}0-9])")
ENTITY = "|".join((EMAIL, IBAN, IPV4, PHONE, CARD))

NAME_WORD = r"\p{Lu}(?:\p{L}|['’](?!s(?!\p{L}))\p{L})+"
PARTICLES = r"(?:(?:van|von|de|der|den|del|della|di|da|dos|la|le|al|el|bin|ibn) +){0,2}"
TITLES = rf"(?<!\p{{L}})(?:(?iu:{ADDRESS})\.?\s+)+"
# Up to five names or initials after forms of address.
TITLED = rf"{TITLES}{PARTICLES}(?:{NAME_WORD}|\p{{Lu}}\.)(?:[ -]*{PARTICLES}(?:{NAME_WORD}|\p{{Lu}}\.)){{0,4}}"
# What can be a name elsewhere in a text: a capitalised word, or an initial before one.
CAPITALISED = rf"(?<!\p{{L}})(?:{NAME_WORD}|\p{{Lu}}(?=\.(?:[ -]?\p{{Lu}}\.)*[ -]?\p{{Lu}}\p{{L}}))"
# Texts without this hold no entity: a digit, an at sign, or a form of address.
HINT = rf"[0-9@]|(?=[DFHMPSdfhmpsГг])(?<!\p{{L}})(?iu:{ADDRESS})\.?\s"

# Syllables of invented names by script, and endings by script and gender.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va".split(),
    "cyrillic": "ба бе бо да де до фа фе га го ка ке ла ле ло ма ме мо на не но па пе ра ре ро са се та те то ва".split(),
    "greek": "βα βε βο δα δε δο φα φε γα γο κα κε λα λε λο μα με μο να νε νο πα πε ρα ρε ρο σα σε τα τε το ζα".split(),
}
ENDINGS = {
    "latin": {"m": "rick", "f": "lina", "n": "lis"},
    "cyrillic": {"m": "слав", "f": "лина", "n": "нко"},
    "greek": {"m": "νος", "f": "νια", "n": "ρι"},
}
MAX_ROUNDS = 30


def entity_kind(mention: Column) -> Column:
    """The kind of a matched text, told by its shape."""
    return (F.when(F.contains(mention, F.lit("@")), "email").when(mention.rlike(rf"^(?:{IPV4})$"), "ipv4")
            .when(mention.rlike(r"^[A-Z]{2}[0-9]{2}"), "iban").when(mention.rlike(r"^\p{L}"), "name")
            .when(mention.rlike(rf"^(?:{PHONE})$"), "phone").otherwise("card"))


def canonical(kind: Column, mention: Column) -> Column:
    """The form shared by all ways to write an entity: numbers without separators, the rest in lower case."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(mention, "[^0-9]", "")).when(
        kind == "iban", F.regexp_replace(F.lower(mention), " ", "")).otherwise(F.lower(mention))


def mentions(docs: DataFrame) -> DataFrame:
    """Distinct ``(text_key, mention, gender)`` of the texts in ``docs(text_key, text)``; names word by word."""
    def titled(forms: tuple[str, ...]) -> Column:
        return F.regexp_extract("phrase", TITLES, 0).rlike(rf"(?<!\p{{L}})(?iu:{'|'.join(forms)})\.?\s")

    plain = docs.select("text_key", F.explode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("mention"),
                        F.lit(None).cast("string").alias("gender"))
    names = docs.select("text_key", F.explode(F.regexp_extract_all("text", F.lit(TITLED), F.lit(0))).alias("phrase"))
    words = F.regexp_extract_all(F.regexp_replace("phrase", TITLES, ""), F.lit(rf"{NAME_WORD}|\p{{Lu}}"), F.lit(0))
    return plain.unionByName(names.select(
        "text_key", F.explode(words).alias("mention"),
        F.when(titled(FEMALE), "f").when(titled(MALE), "m").alias("gender"))).distinct()


def keyed_numbers(key: str, *parts: str) -> Column:
    """32 numbers from 0 to 65535 that depend on the key and the named columns."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *[F.col(p).cast("string") for p in parts]), 512)
    return F.transform(F.sequence(F.lit(0), F.lit(31)),
                       lambda i: F.conv(F.substring(digest, i * 4 + 1, 4), 16, 10).cast("int"))


def surrogate() -> Column:
    """The surrogate of an entity ``(kind, value, gender, attempt)`` whose keyed numbers are in ``k``.

    Letters and digits are replaced within their class; dots, hyphens and the
    like stay.  A card number that passes the Luhn check gets one that does.
    """
    value, k = F.col("value"), F.col("k")
    chars = F.split(value, "")

    def swap(c: Column, i: Column) -> Column:
        # Positions beyond the 32 numbers mix two of them.
        n = F.get(k, i % 32) + F.get(k, (F.floor(i / 32) + i + 7).cast("int") % 32) * F.floor(i / 32)
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (n % 26 + 1).cast("int"), F.lit(1))
        return F.when(c.rlike("[0-9]"), (n % 10).cast("int").cast("string")).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    mixed = F.array_join(F.transform(chars, swap), "")
    local = F.length(F.substring_index(value, "@", 1))
    email = F.concat(F.substring(mixed, F.lit(1), local), F.lit("@"),
                     F.substring(mixed, local + 2, F.length(value) - local - 1 - F.length(F.substring_index(value, ".", -1))),
                     F.substring_index(value, ".", -1))
    # The country code of an IBAN and the first digit of a phone number stay.
    iban = F.concat(F.substring(value, 1, 2), F.substring(mixed, F.lit(3), F.length(value)))
    phone = F.concat(F.substring(value, 1, 1), F.substring(mixed, F.lit(2), F.length(value)))
    body = F.substring(mixed, F.lit(1), F.length(value) - 1)
    valid = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                           lambda c: F.call_function("luhn_check", c)), F.lit(0))
    card = F.when(F.call_function("luhn_check", value), valid).otherwise(mixed)
    ipv4 = F.array_join(F.transform(F.slice(k, 1, 4), lambda n: (n % 254 + 1).cast("string")), ".")
    name = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        choices = F.array(*map(F.lit, syllables))
        stem = F.array_join(F.transform(F.slice(k, 1, 4), lambda n: F.get(choices, n % len(syllables))), "")
        end = F.element_at(F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair]), F.col("gender"))
        name = F.when(value.rlike(rf"^\p{{Is{script.title()}}}"), F.concat(stem, end)).otherwise(name)
    name = F.coalesce(name, mixed)
    kind = F.col("kind")
    return (F.when(kind == "email", email).when(kind == "iban", iban).when(kind == "phone", phone)
            .when(kind == "card", card).when(kind == "ipv4", ipv4).otherwise(name))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``(kind, value, gender)`` a surrogate that no other entity has or is.

    Entities whose surrogate is taken draw again with the next attempt; the
    earliest attempt, then the smallest value, keeps a surrogate.
    """
    current = entities.withColumn("attempt", F.lit(0))
    for _ in range(MAX_ROUNDS):
        drawn = store(current.withColumn("k", keyed_numbers(key, "kind", "value", "attempt"))
                      .withColumn("surrogate", surrogate()).drop("k"), "surrogates")
        rank = F.struct("attempt", "value")
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(rank).alias("owner"), F.count("*").alias("n"))
        shared = owners.where("n > 1").select("kind", "surrogate", F.col("owner.value").alias("owner"))
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(None).cast("string").alias("owner"))
        taken = shared.unionByName(real.join(drawn.select("kind", "surrogate"), ["kind", "surrogate"], "left_semi"))
        again = (drawn.join(taken, ["kind", "surrogate"]).where(~F.col("value").eqNullSafe(F.col("owner")))
                 .select("kind", "value").distinct())
        again = store(again, "collisions")
        if again.isEmpty():
            return drawn.drop("attempt")
        current = (drawn.drop("surrogate").join(again.withColumn("again", F.lit(1)), ["kind", "value"], "left")
                   .withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again"))
    raise ValueError("too many entities for the surrogates of their format")


def rendered(kind: Column, mention: Column, new: Column) -> Column:
    """``new`` in the mention's own writing: its separators for numbers, its letter case for the rest."""
    digits = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(
        new, F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")
    iban = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(c != " ", F.upper(F.substring(
        new, F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), " ", "")), F.lit(1)))).otherwise(c)), "")
    cased = F.when(mention.rlike(r"^\P{Ll}{2,}$"), F.upper(new)).when(mention.rlike(r"^\p{Lu}"), F.concat(
        F.upper(F.substring(new, 1, 1)), F.substring(new, F.lit(2), F.length(new)))).otherwise(new)
    return (F.when(kind.isin("phone", "card"), digits).when(kind == "iban", iban)
            .when(F.length(mention) == 1, F.upper(F.substring(new, 1, 1))).otherwise(cased))


def replace_personal_data(docs: DataFrame, key: str, column: str = "replaced") -> DataFrame:
    """Replace personal data in the column ``text``; add ``column``, how many entities were replaced.

    Null texts stay null and empty ones empty, with 0.  Texts without personal
    data pass by unchanged and are not shuffled.  Repeated texts get the same
    replacements.  All other columns stay as they are, but for one named like ``column``,
    which is replaced.  Who knows ``key`` can test guesses at the replaced data, so keep it secret.
    """
    key_name, map_name, named, parts = (free_name(docs, n) for n in ("text_key", "surrogate_of", "has_names", "text_parts"))
    has = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(f"{ENTITY}|{TITLED}"), F.lit(False))
    clean = docs.where(~has).withColumn(column, F.lit(0).cast("long"))
    dirty = docs.where(has).withColumn(key_name, F.sha2("text", 256))
    found = store(mentions(dirty.select(F.col(key_name).alias("text_key"), "text")), "mentions")
    kinds = found.withColumn("kind", entity_kind(F.col("mention"))).withColumn(
        "value", canonical(F.col("kind"), F.col("mention")))
    # One gender for a name in the whole corpus; mixed or no evidence is neutral.
    entities = kinds.groupBy("kind", "value").agg(F.coalesce(
        F.when(F.min("gender") == F.max("gender"), F.min("gender")), F.lit("n")).alias("gender"))
    new = assign_surrogates(entities, key).select("kind", "value", "surrogate")
    # A name can recur in capitals, or in a heading's without.
    written = F.when(F.col("kind") == "name", F.array("mention", F.upper("mention"), F.initcap("value"))).otherwise(
        F.array("mention"))
    pairs = (kinds.select("text_key", "kind", "value", F.explode(written).alias("mention")).distinct()
             .join(new, ["kind", "value"]).select(
                 "text_key", "mention", "kind", rendered(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new")))
    maps = pairs.groupBy(F.col("text_key").alias(key_name)).agg(
        F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias(map_name),
        F.bool_or(F.col("kind") == "name").alias(named))
    joined = dirty.join(maps, key_name)

    def pieces(pattern: str) -> Column:
        """The text cut at the pattern's matches: what stands before each, the match, and its surrogate if it has one."""
        return F.zip_with(F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
                          lambda plain, hit: F.struct(plain.alias("plain"), hit.alias("hit"),
                                                      F.element_at(F.col(map_name), hit).alias("new")))

    # Only texts with names are searched for them word by word.
    cut = joined.withColumn(parts, F.when(F.col(named), pieces(f"{ENTITY}|{CAPITALISED}")).otherwise(pieces(ENTITY)))
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["plain"], F.coalesce(p["new"], p["hit"], F.lit("")))), "")
    changed = cut.withColumn("text", text).withColumn(
        column, F.size(F.filter(parts, lambda p: p["new"].isNotNull())).cast("long"))
    return clean.unionByName(changed.select(*clean.columns))


def pseudonymize_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements.

    Without a ``key``, each call draws a new one, and its surrogates can't be matched with another call's.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key or secrets.token_hex(32))
