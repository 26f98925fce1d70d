"""Personal data and secrets replaced by keyed surrogates of the same type and format.

E-mail and IP addresses, phone and card numbers, access keys, passwords, tokens and titled names are
found by pattern. A surrogate is derived from a secret key and the entity's identity, its value
without case or separators, so one entity has one surrogate in every document and spelling, and
nothing can be traced back without the key. Numbers keep their separators, names their title and
its gender and their script; addresses come from reserved ranges that belong to nobody.

Given names and surnames have surrogates of their own, whatever title stands before them. A name
found with a title is also replaced where it stands without one in the same document.

Over all distinct entities, surrogates that two would share, or that are themselves real entities of
the corpus, are drawn again until every entity has its own.

Defined cases: null texts stay null; empty texts and texts without entities stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import require_checkpoint_dir

# In this order: an entity has the first type whose pattern matches it.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "password": r"(?<=password=)[^\s,;\"']+",
    "token": r"\b[0-9a-fA-F]{32,64}\b",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}\b",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "woman": r"\b(?:Mrs|Ms|Frau|Madame|Señora)\b\.? (?:\p{Lu}\p{Ll}+)(?: \p{Lu}\p{Ll}+)?",
    "man": r"\b(?:Mr|Herr|Monsieur|Señor)\b\.? (?:\p{Lu}\p{Ll}+)(?: \p{Lu}\p{Ll}+)?",
}
ANY_ENTITY = "|".join(PATTERNS.values())

TITLED_NAME = f"^(?:{PATTERNS['woman']}|{PATTERNS['man']})$"
# Endings of given names by gender, for names in Latin and in Cyrillic script.
ENDINGS = {("woman", "latin"): "na", ("man", "latin"): "n", ("woman", "cyrillic"): "на", ("man", "cyrillic"): "н"}


def entity_type(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        # A password is known by what stands before it, which an entity no longer has.
        whole = F.lit(False) if name == "password" else F.regexp_like(entity, F.lit(f"^(?:{pattern})$"))
        kind = F.when(whole, name).otherwise(kind)
    return F.coalesce(kind, F.lit("password"))


def identity(entity: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", ""))
            .when(kind.isin("email", "token"), F.lower(entity))
            .when(kind.isin("woman", "man", "surname"), F.concat_ws(" ", kind, F.lower(entity))).otherwise(entity))


def name_parts(entity: Column, kind: Column) -> Column:
    """(entity, kind) of each name in a titled name: a given name has its title's gender as kind, the last is a surname."""
    names = F.split(F.regexp_replace(entity, r"^\S+ ", ""), " ")
    return F.transform(names, lambda name, at: F.struct(
        name.alias("entity"), F.when(at == F.size(names) - 1, "surname").otherwise(kind).alias("kind")))


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity on the given attempt."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, identity(entity, kind), attempt.cast("string"))
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    digits = F.translate(stream, "abcdef", "274961")
    letters = F.translate(stream, "0123456789", "ghkmnprstw")

    def number(first: int) -> Column:
        return F.conv(F.substring(stream, first, 2), 16, 10)

    def like(at: Column) -> Column:
        """The character at a place, replaced by one of its class; digits count without separators."""
        char = F.substr(entity, at, F.lit(1))
        place = F.when(kind.isin("phone", "card"),
                       F.length(F.regexp_replace(F.substr(entity, F.lit(1), at), r"\D", ""))).otherwise(at)
        place = F.pmod(place, F.lit(128)) + 1
        return (F.when(char.rlike("[0-9]"), F.substr(digits, place, F.lit(1)))
                .when(char.rlike("[a-z]"), F.substr(F.when(kind == "token", stream).otherwise(letters), place, F.lit(1)))
                .when(char.rlike("[A-Z]"), F.upper(F.substr(F.when(kind == "token", stream).otherwise(letters), place, F.lit(1))))
                .otherwise(char))

    same_format = F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), like), "")
    cyrillic = entity.rlike(r"\p{IsCyrillic}")

    def ending(script: str) -> Column:
        return F.when(kind == "woman", ENDINGS["woman", script]).when(kind == "man", ENDINGS["man", script]).otherwise("")

    name = F.initcap(F.translate(F.substring(stream, 9, 8), "0123456789abcdef", "aeiouaeioulmnrst"))
    name = F.when(cyrillic, F.concat(F.translate(name, "aeioulmnrstAEIOULMNRST", "аеиоулмнрстАЕИОУЛМНРСТ"), ending("cyrillic"))
                  ).otherwise(F.concat(name, ending("latin")))
    return (F.when(kind == "email", F.concat(F.substring(letters, 1, 12), F.lit("@example.org")))
            .when(kind == "ip", F.concat_ws(".", 240 + F.pmod(number(1).cast("int"), F.lit(15)), number(3), number(5), number(7)))
            .when(kind == "access_key", F.concat(F.lit("AKIA"), F.substr(same_format, F.lit(5))))
            .when(kind.isin("woman", "man", "surname"), name)
            .otherwise(same_format))


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))


def _keyed_entities(text: Column) -> Column:
    """(entity, kind) of everything in a text that has a surrogate of its own."""
    def keyed(entity: Column) -> Column:
        kind = entity_type(entity)
        return F.when(kind.isin("woman", "man"), name_parts(entity, kind)).otherwise(
            F.array(F.struct(entity.alias("entity"), kind.alias("kind"))))

    return F.flatten(F.transform(F.array_distinct(_entities(text)), keyed))


def drawn_again(documents: DataFrame, key: str) -> DataFrame:
    """(identity, attempt) of the entities whose first surrogate was taken."""
    require_checkpoint_dir(documents.sparkSession)
    kind = F.col("kind")
    current = (documents.select(F.inline(_keyed_entities(F.col("text"))))
               .groupBy(identity(F.col("entity"), kind).alias("identity"), "kind").agg(F.min("entity").alias("entity"))
               .withColumn("attempt", F.lit(0)).checkpoint())
    real = current.select(F.col("identity").alias("taken")).distinct()
    while True:
        drawn = current.withColumn("drawn", surrogate(F.col("entity"), kind, F.col("attempt"), key))
        drawn = drawn.withColumn("drawn", identity(F.col("drawn"), kind))
        owners = drawn.groupBy("drawn").agg(F.min("identity").alias("owner"))
        clashing = (drawn.join(owners, "drawn").join(real, F.col("drawn") == F.col("taken"), "left")
                    .withColumn("clashes", (F.col("identity") != F.col("owner")) | F.col("taken").isNotNull()))
        current = clashing.select("identity", "kind", "entity", "clashes",
                                  (F.col("attempt") + F.col("clashes").cast("int")).alias("attempt")).checkpoint()
        if current.where("clashes").isEmpty():
            return current.where("attempt > 0").select("identity", "attempt")


def with_surrogates(documents: DataFrame, key: str, replaced: str | None = None) -> DataFrame:
    """``documents`` with every entity in ``text`` replaced; ``replaced`` names a column for their number."""
    again = drawn_again(documents, key)
    if again.isEmpty():
        attempts = documents.withColumn("_attempts", F.lit(None).cast("map<string,int>"))
    else:
        found = documents.select(F.xxhash64("text").alias("_text_id"), F.inline(_keyed_entities(F.col("text"))))
        maps = (found.select("_text_id", identity(F.col("entity"), F.col("kind")).alias("identity")).distinct()
                .join(again, "identity").groupBy("_text_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_attempts")))
        attempts = (documents.withColumn("_text_id", F.xxhash64("text")).join(maps, "_text_id", "left").drop("_text_id"))

    def renamed(entity: Column, kind: Column) -> Column:
        attempt = F.coalesce(F.try_element_at("_attempts", identity(entity, kind)), F.lit(0))
        return surrogate(entity, kind, attempt, key)

    def replace(entity: Column) -> Column:
        kind = entity_type(entity)
        names = F.transform(name_parts(entity, kind), lambda part: renamed(part["entity"], part["kind"]))
        mentioned = F.element_at(F.filter("_names", lambda name: name["entity"] == entity), 1)
        return (F.when(kind.isin("woman", "man"), F.concat_ws(" ", F.substring_index(entity, " ", 1), F.array_join(names, " ")))
                .when(F.exists("_names", lambda name: name["entity"] == entity), renamed(mentioned["entity"], mentioned["kind"]))
                .otherwise(renamed(entity, kind)))

    titled = F.filter("_entities", lambda entity: entity.rlike(TITLED_NAME))
    marked = (attempts.withColumn("_entities", _entities(F.col("text")))
              .withColumn("_names", F.array_distinct(F.flatten(F.transform(titled, lambda e: name_parts(e, entity_type(e)))))))
    # Names consist of letters only, so they need no escapes in a pattern.
    any_name = F.concat(F.lit(ANY_ENTITY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(F.col("_names.entity"), "|"),
                        F.lit(r")(?![\p{L}\p{N}])"))
    named = F.size("_names") > 0
    marked = marked.withColumn("_entities", F.when(named, F.regexp_extract_all("text", any_name, F.lit(0))).otherwise(F.col("_entities")))
    between = F.when(named, F.split("text", any_name)).otherwise(F.split("text", ANY_ENTITY))
    text = F.array_join(F.flatten(F.zip_with(between, F.transform("_entities", replace), lambda plain, new: F.array(
        plain, F.coalesce(new, F.lit(""))))), "")
    changed = F.when(F.size("_entities") > 0, text).otherwise(F.col("text"))
    columns = [changed.alias(c) if c == "text" else F.col(c) for c in documents.columns if c != replaced]
    if replaced:
        columns.append(F.coalesce(F.size("_entities"), F.lit(0)).alias(replaced))
    return marked.select(*columns)
