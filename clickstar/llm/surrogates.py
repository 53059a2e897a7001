"""Replacing personal data by keyed surrogates of the same kind and form, in DataFrame functions only."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.sources.tables import read_table

#: Titles that give a person away, by gender.
TITLES = {"female": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Г-жа"), "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н")}
#: Surrogate first names by gender and script.
NAMES = {
    ("female", "latin"): ("Ada", "Clara", "Edith", "Greta", "Ines", "Lena", "Mara", "Nora", "Paula", "Vera"),
    ("male", "latin"): ("Adam", "Carl", "Emil", "Georg", "Hugo", "Jonas", "Leon", "Oscar", "Paul", "Victor"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Максим", "Олег", "Павел"),
}
#: Syllables that surrogate family names are made of, by script.
SYLLABLES = {"latin": "ba de fi go ku la me ni po ra se ti vo wa xe zu".split(), "cyrillic": "ба де фи го ку ла ме ни по ра се ти во за ше ру".split()}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_IPV4 = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
#: All eight groups, or a shortened address of a range in use, so that times and slices of code don't count.
_IPV6 = r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[23Ff][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)"
#: How keys of well-known services begin.
_KEY_START = r"(?:(?:AKIA|ASIA)(?=[0-9A-Z]{16})|AIza(?=[\w-]{35})|(?:sk|pk|rk)[-_](?=[\w-]{20})|gh[oprsu]_(?=\w{30})|github_pat_(?=\w{20})|glpat-(?=[\w-]{20})|hf_(?=\w{30})|npm_(?=\w{30})|xox[abeprs]-(?=[\w-]{10})|eyJ(?=[\w-]+\.eyJ))"
_PASSWORD = "[Pp]ass(?:word|wd|phrase)|PASS(?:WORD|WD|PHRASE)|[Pp]wd|PWD"
#: A value behind a name: of passwords any in quotes, else those with a digit.
_VALUE = (
    r"(?<=[=:][ \"']{0,2})(?:"
    rf"(?<=(?:{_PASSWORD})[\"']? ?[=:] ?[\"'])[^\s\"'<>]{{4,}}(?=[\"'])"
    rf"|(?<=(?:{_PASSWORD}|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Kk]ey|KEY)[\"']? ?[=:] ?[\"']?)(?=[^\s\"'<>,;]*[0-9])[^\s\"'<>,;]{{5,}}[^\s\"'<>,;.:)\]}}])"
)
#: A word of a name, without a genitive's ending.
_NAME = r"\p{Lu}(?:(?!['’]s?(?!\p{L}))[\p{L}'-]){1,60}+"
#: What counts as an entity, in the order in which kinds are tried; none holds a group.
#: Repeated groups never give back what they took, so that texts of any length are searched in bounded stack.
#: Dates, decimals, versions and rows of short figures are no numbers of this kind.
KINDS = {
    "value": _VALUE,
    "key": rf"(?<![0-9A-Za-z]){_KEY_START}[\w-]+(?:\.[\w-]{{10,}}+)*+",
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]++(?:\.[\w-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
    "address": rf"(?<![0-9.])(?<![Vv])(?<![Vv]ersion ){_IPV4}(?![0-9]|\.[0-9])",
    "long address": rf"(?<![0-9A-Za-z:.]){_IPV6}(?![0-9A-Za-z:]|\.[0-9])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?=(?:[A-Z ]{0,6}[0-9]){8})(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4})(?: (?=[A-Z]{0,3}[0-9])[0-9A-Z]{4}){1,6}(?: [0-9][0-9A-Z]{0,2})?)(?![0-9A-Za-z])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})|\([0-9]{3}\)|[0-9]{3}(?=[.-]))[ .-]?[0-9]{3}[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4})?(?![0-9])",
    "number": r"(?<![0-9])(?<![0-9][.,])(?![0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9]))(?=[0-9](?:[ -]?[0-9]){8,18}(?![ -]?[0-9])|[0-9]{20})[0-9]{3,}+(?:[ -][0-9]{2,}+){0,8}+(?![0-9])",
    "person": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())


def kind_of(mention: Column) -> Column:
    """The first kind that matches the whole mention."""
    return reduce(lambda other, kind: F.when(mention.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(other), reversed(KINDS), F.lit(None))


def _groups(address: Column) -> Column:
    """All eight groups of a long network address, without leading zeros."""
    part = lambda nth: F.filter(F.split(F.get(F.split(address, "::"), F.lit(nth)), ":"), lambda group: group != "")
    front, back = F.coalesce(part(0), F.array()), F.coalesce(part(1), F.array())
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(front) - F.size(back), F.lit(0)))
    return F.array_join(F.transform(F.concat(front, zeros, back), lambda group: F.regexp_replace(group, "^0+(?=.)", "")), ":")


def canonical(mention: Column) -> Column:
    """What mentions of one entity have in common: mail and network addresses as they are, long ones with
    all groups, numbers and secrets without separators, persons by family name, all in lower case."""
    plain = F.lower(mention)
    return (
        F.when(mention.rlike(rf"@|^{_IPV4}$"), plain)
        .when(mention.rlike(rf"^{_IPV6}$"), _let(plain, _groups))
        .when(mention.rlike(rf"^(?:{_TITLE})\.? "), F.substring_index(plain, " ", -1))
        .otherwise(F.regexp_replace(plain, r"[^\p{L}\p{N}]", ""))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _gender(mention: Column) -> Column:
    return F.when(mention.rlike("^(?:" + "|".join(TITLES["female"]) + r")\b"), "female").otherwise("male")


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def person(mention: Column) -> Column:
    """Gender and full name of a person, in lower case; null if the mention doesn't give a first name.
    No canonical form of another entity holds a space."""
    name = F.regexp_replace(mention, rf"^(?:{_TITLE})\.? ", "")
    return F.when((name != mention) & name.contains(" "), F.concat_ws(" ", _gender(mention), F.lower(name)))


def _digest(key: str, entity: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\u001f", F.lit(key), entity, attempt.cast("string")), 512)


def _pick(digest: Column, at: int | Column, values) -> Column:
    """One of ``values`` by four hex digits of the digest."""
    number = F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, values)), number % len(values))


def _more(digest: Column, attempt: Column, script: str) -> Column:
    """Two more syllables for each attempt after the first, up to 28: free names don't run out."""
    steps = F.sequence(F.lit(4), F.least(2 * attempt, F.lit(28)) + 3)
    return F.when(attempt > 0, F.array_join(F.transform(steps, lambda i: _pick(digest, 4 * i + 1, SYLLABLES[script])), "")).otherwise("")


def _reformed(mention: Column, digest: Column) -> Column:
    """``mention`` with each digit and letter replaced by the digest's, signs and case as they are."""
    stream = F.concat(digest, F.sha2(digest, 512))
    digits, letters = F.translate(stream, "abcdef", "036925"), F.translate(stream, "0123456789", "ghijkmnprs")

    def add(state: Column, char: Column) -> Column:
        nth = state["nth"] % 256 + 1
        letter = F.substr(letters, nth, F.lit(1))
        new = (
            F.when(char.rlike("[0-9]"), F.substr(digits, nth, F.lit(1)))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter)
        )
        return F.struct(F.concat(state["text"], F.coalesce(new, char)).alias("text"), (state["nth"] + new.isNotNull().cast("int")).alias("nth"))

    return F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("nth")), add)["text"]


def surrogate(mention: Column, key: str, attempt: Column) -> Column:
    """The replacement of a mention, for persons without the first name. It depends on the key, the entity
    and the attempt, so all mentions of an entity are replaced alike, each in its own form."""
    return _let(_digest(key, canonical(mention), attempt), lambda digest: _let(kind_of(mention), lambda kind: _made(mention, kind, digest, attempt)))


def _made(mention: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    byte = lambda at: F.conv(F.substring(digest, at, 2), 16, 10)
    family = {s: F.initcap(F.concat(*(_pick(digest, at, SYLLABLES[s]) for at in (1, 5, 9, 13)), _more(digest, attempt, s))) for s in SYLLABLES}
    last = F.when(_script(F.substring_index(mention, " ", -1)) == "cyrillic", family["cyrillic"]).otherwise(family["latin"])
    size = F.char_length(mention) + attempt
    hexed = F.substr(F.repeat(digest, F.ceil(size / 128).cast("int")), F.lit(1), size)
    begin = F.regexp_extract(mention, f"^{_KEY_START}", 0)
    return (
        F.when(kind == "address", F.concat_ws(".", byte(1), byte(3), byte(5), byte(7)))
        .when(kind == "long address", F.array_join(F.array(*(F.substring(digest, at, 4) for at in range(1, 33, 4))), ":"))
        .when(kind == "key", F.concat(begin, _reformed(F.substr(mention, F.char_length(begin) + 1), digest)))
        .when(kind.isNull(), hexed)  # a value, known by the name before it only
        .when(kind == "email", F.concat(_reformed(F.substring_index(mention, "@", 1), digest), F.lit("@"), F.substring(digest, 65, 8), F.lit(".example")))
        .when(kind == "secret", F.when(mention.rlike("[A-F]"), F.upper(hexed)).otherwise(hexed))
        .when(kind == "person", F.concat(F.regexp_extract(mention, rf"^(?:{_TITLE})\.? ", 0), last))
        .otherwise(_reformed(mention, digest))
    )


def first_name(who: Column, key: str, attempt: Column) -> Column:
    """The surrogate first name of a ``person``, by gender and script."""
    gender, script = F.substring_index(who, " ", 1), _script(F.get(F.split(who, " "), F.lit(1)))
    made = lambda digest, of: F.concat(_pick(digest, 1, NAMES[of]), _more(digest, attempt, of[1]))
    choice = lambda digest: reduce(lambda other, of: F.when((gender == of[0]) & (script == of[1]), made(digest, of)).otherwise(other), NAMES, F.lit(None))
    return _let(_digest(key, who, attempt), choice)


def retries(entities: DataFrame, key: str) -> DataFrame:
    """``entity, attempt`` of the entities whose first surrogate is taken.

    ``entities`` has one ``mention`` per ``entity``. A surrogate that two entities share, or that is
    itself an entity, is tried again for all but the first of them until none is left. Full names are
    entities beside the family name: no two first names of a family get the same surrogate.
    """
    entity, attempt = F.col("entity"), F.col("attempt")
    full = F.concat_ws(" ", first_name(entity, key, attempt), F.substring_index(entity, " ", -1))
    now = entities.withColumn("attempt", F.lit(0))
    while True:
        made = stored(now.withColumn("made", F.when(entity.contains(" "), full).otherwise(canonical(surrogate(F.col("mention"), key, attempt)))), "surrogates")
        first = made.groupBy("made").agg(F.min("entity").alias("first"), F.count("*").alias("n")).where("n > 1")
        shared = made.join(first, "made").where("entity != first").select("entity")
        real = made.join(entities.select(F.col("entity").alias("made")), "made", "left_semi").select("entity")
        clashing = stored(shared.unionByName(real).distinct().withColumn("clash", F.lit(1)), "clashes")
        if clashing.isEmpty():
            return made.where("attempt > 0").select("entity", "attempt")
        now = made.join(clashing, "entity", "left").select("entity", "mention", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` as a column ``document`` beside ``text`` with its entities replaced, and ``n_entities``.

    Entities keep apart: no two get the same surrogate, and one entity gets the same everywhere. Null
    texts stay null. Without ``key`` the replacements can't be told from the originals.

    Once a text names a person with a title, the bare family name and the full name are replaced all over it.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    mentions = stored(docs.select(F.xxhash64("text").alias("text_key"), F.explode(found).alias("mention")), "mentions")
    entities = F.array_compact(F.array(canonical(F.col("mention")), person(F.col("mention"))))
    named = mentions.withColumn("entity", F.explode(entities))
    again = retries(named.groupBy("entity").agg(F.min("mention").alias("mention")), key)
    tried = F.when(F.col("attempt").isNotNull(), F.struct("entity", "attempt"))
    by_text = named.join(again, "entity", "left").groupBy("text_key").agg(F.map_from_entries(F.collect_set(tried)).alias("attempts"))
    packed = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_key")).join(by_text, "text_key", "left")
    text, every = F.col("document.text"), F.col("every")
    # Texts without a mention have no row in by_text and aren't searched again.
    packed = packed.withColumn("every", F.when(F.col("attempts").isNotNull(), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))))
    attempt = lambda entity: F.coalesce(F.col("attempts")[entity], F.lit(0))

    def named(mention: Column, made: Column, who: Column) -> Column:
        first = _let(attempt(who), lambda nth: first_name(who, key, nth))
        whole = F.concat(F.regexp_extract(mention, rf"^(?:{_TITLE})\.? ", 0), first, F.lit(" "), F.substring_index(made, " ", -1))
        return F.when(who.isNotNull(), whole).otherwise(made)

    def replaced(mention: Column) -> Column:
        made = _let(attempt(canonical(mention)), lambda nth: surrogate(mention, key, nth))
        return _let(made, lambda made: _let(person(mention), lambda who: named(mention, made, who)))

    packed = packed.withColumn("new", F.transform(every, replaced))
    # Each person's words after the title, before and after.
    untitled = lambda mention: F.split(F.regexp_replace(mention, rf"^(?:{_TITLE})\.? ", ""), " ")
    titled = lambda pair: pair["every"].rlike(rf"^(?:{_TITLE})\.? ")
    persons = F.transform(F.filter(F.arrays_zip("every", "new"), titled), lambda pair: F.struct(untitled(pair["every"]).alias("real"), untitled(pair["new"]).alias("made")))
    packed = packed.withColumn("persons", F.array_distinct(persons))

    def renamed(gap: Column) -> Column:
        whole = lambda words: F.concat(F.lit(r"(?<![\p{L}'-])"), words, F.lit(r"(?![\p{L}-])"))
        full = lambda text, who: F.regexp_replace(text, whole(F.array_join(who["real"], " ")), F.array_join(who["made"], " "))
        family = lambda text, who: F.regexp_replace(text, whole(F.element_at(who["real"], -1)), F.element_at(who["made"], -1))
        return F.aggregate("persons", F.aggregate("persons", gap, full), family)

    between = F.split(text, ENTITY, -1)
    between = F.when(F.size("persons") > 0, F.transform(between, renamed)).otherwise(between)
    joined = F.array_join(F.zip_with(between, F.col("new"), lambda gap, made: F.concat(gap, F.coalesce(made, F.lit("")))), "")
    return packed.select(
        "document", F.when(F.size(every) > 0, joined).otherwise(text).alias("text"), F.greatest(F.size(every), F.lit(0)).cast("long").alias("n_entities")
    )


def private_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All ``documents`` with personal data and secrets replaced.

    Whoever has the key can tell which surrogate stands for a known name. Without one, a key is drawn that
    nobody keeps, and another run gives other surrogates.
    """
    key = key or secrets.token_hex(32)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, key).select("document.doc_id", "text", "n_entities", (F.col("n_entities") > 0).alias("private"))
