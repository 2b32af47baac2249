"""Replace personal data in texts by keyed surrogates of the same kind and format.

Entities are found by pattern.  What identifies one, such as its letters and digits, is
its identity: the same identity gets the same surrogate everywhere, in the format of each
occurrence.  A surrogate that two identities share, or that itself occurs as a real
entity, is drawn again.  Given names and surnames are replaced separately, so one person
keeps one surrogate under every title, with or without the given name.  Only built-in
column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.storage import checkpoint_root

#: A name such as Smith, McDonald, O'Brien or Smith-Jones, without the "'s" of a possessive.
_CAPITALISED = r"\p{Lu}(?:\p{L}*\p{Ll}|(?=['’]\p{Lu}))(?:(?:['’]\p{Lu}|-\p{L})\p{L}*\p{Ll})*"
#: Title patterns, by the gender they tell.
_MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|Г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Señora|Sra|Госпожа|Г-жа"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|Dr|Prof)\.?"
#: Kind of entity and its pattern, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}\.[A-Za-z]{2,18}",
    "secret": r"""(?<=password=)[^\s"',;]{4,}|(?<=(?:token|secret|api_key) = ")[^\s"]{8,}|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"""
    # After other forms of the same words only what holds a digit counts, as prose may follow them too.
    r"""|(?<=["'=]|[:=] )(?<=(?:password|passwd|secret|token|api_key) ?[:=] ?["']?)(?=[^\s"',;]*\d)[^\s"',;]{6,}|(?<=Bearer )[\w.~+/-]{16,}""",
    "account": r"(?<!\w)[A-Z]{2}\d{2} ?(?:[A-Z]{4} ?)?\d{4}(?: ?[0-9A-Z]{4}){2,6}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<!\w)\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\w)"
    # Ten plain digits may be any number, so a word before them must tell.
    r"|(?<!\w)(?=\d{10}(?!\w))(?<=(?:[Pp]hone|[Tt]el|[Cc]all|[Mm]obile|[Cc]ell|[Ff]ax)[.:]{0,2} )\d{10}",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){3}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?<![\w.])(?<![Vv]ersion |[Rr]elease )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "address6": r"(?<![\w:])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9A-Fa-f]{3,4}:(?:[0-9A-Fa-f]{1,4}:){0,5}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "person": rf"(?=[DFHMPSГ])(?<!\w){_TITLE} {_CAPITALISED}(?: {_CAPITALISED})?",
}
ANY = "|".join(PATTERNS.values())
#: A character that every entity but keys and persons holds; it passes over ordinary text quickly.
_HINT = "[0-9@=]"
#: Given names by script and gender, and syllables that surnames are built of, by script.
_GIVEN = {
    ("latin", "male"): "Alan Bruno Carl David Emil Felix Georg Henry Ivan Jonas Karl Leon Martin Noel Oscar Paul",
    ("latin", "female"): "Anna Berta Clara Diana Elena Flora Greta Helen Irene Julia Karla Laura Maria Nina Olga Paula",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Захар Игорь Кирилл Леонид Максим Никита Олег Павел Роман Сергей",
    ("cyrillic", "female"): "Анна Белла Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лариса Мария Нина Ольга Полина Раиса",
}
#: Ends of given names that are built of syllables, by script and gender.
_ENDINGS = {("latin", "male"): "n", ("latin", "female"): "na", ("cyrillic", "male"): "н", ("cyrillic", "female"): "на"}
_SYLLABLES = {
    "latin": "ba do fe ga hu ka le mi no pe ra so ta vi wa ze",
    "cyrillic": "ба до фе га ху ка ле ми но пе ра со та ви ва зе",
}


def _whole(kind: str) -> str:
    """Pattern that a found entity of this kind matches by itself, its surroundings being cut off."""
    if kind == "secret":
        return r"^(?:AKIA|ASIA)[0-9A-Z]{16}$"
    if kind == "phone":
        return rf"^(?:{PATTERNS[kind]}|\d{{10}})$"
    if kind == "person":
        return rf"^(?:{PATTERNS[kind]}|{_CAPITALISED} {_CAPITALISED})$"
    return f"^(?:{PATTERNS[kind]})$"


def _kind(entity: Column) -> Column:
    kinds = [k for k in PATTERNS if k != "secret"]
    out = F.when(entity.rlike(_whole("secret")), "secret")
    for kind in kinds:
        out = out.when(entity.rlike(_whole(kind)), kind)
    return out.otherwise("secret")


def _own_pattern(text: Column) -> Column:
    """``ANY``, and the full names that ``text`` gives with a title, wherever they stand without one."""
    names = F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0)), lambda e: F.regexp_replace(e, rf"^{_TITLE} ", ""))
    full = F.array_distinct(F.filter(names, lambda n: n.contains(" ")))
    return F.when(F.size(full) > 0, F.concat(F.lit(rf"{ANY}|(?=\p{{Lu}})(?<!\p{{L}})(?:"), F.array_join(full, "|"), F.lit(r")(?!-?\p{L})"))).otherwise(ANY)


def _parts(entity: Column, kind: Column) -> Column:
    """What is replaced in an entity: (part, kind, identity), two parts for a given name and a surname.

    The identity is what two mentions share: of a given name its gender, script and letters, of a
    surname the latter two, else mostly letters and digits.
    """
    gender = F.when(entity.rlike(rf"^(?:{_FEMALE})\b"), "female").when(entity.rlike(rf"^(?:{_MALE})\b"), "male").otherwise("any")
    script = F.when(entity.rlike(r"\p{IsCyrillic}{2}$"), "cyrillic").otherwise("latin")
    name = F.regexp_replace(entity, rf"^{_TITLE} ", "")
    digits = F.regexp_replace(entity, r"\D", "")
    identity = (
        F.when(kind.isin("email", "address6"), F.lower(entity))
        .when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind.isin("card", "social"), digits)
        .when(kind == "account", F.replace(entity, F.lit(" "), F.lit("")))
        .otherwise(entity)
    )

    def part(number: int, kind: Column, identity: Column) -> Column:
        return F.struct(F.lit(number).alias("part"), kind.alias("kind"), identity.alias("identity"))

    given = part(0, F.lit("given"), F.concat_ws("|", gender, script, F.substring_index(name, " ", 1)))
    surname = F.concat_ws("|", F.lit("any"), script, F.substring_index(name, " ", -1))
    return (
        F.when((kind == "person") & name.contains(" "), F.array(given, part(1, F.lit("person"), surname)))
        .when(kind == "person", F.array(part(0, F.lit("person"), surname)))
        .otherwise(F.array(part(0, kind, identity)))
    )


def _draw(seed: Column, at: Column | int, size: int) -> Column:
    """A number below ``size`` from the hexadecimal ``seed``, different for each place."""
    start = (F.lit(at) * 4) % 124 + 1 if isinstance(at, int) else (at * 4) % 124 + 1
    return F.conv(F.substring(seed, start, F.lit(4)), 16, 10).cast("int") % size


def _letters(model: Column, seed: Column) -> Column:
    """Replace every letter and digit of ``model`` by another of its class, hexadecimal text staying so."""
    hexadecimal = model.rlike("^[0-9a-f:]+$")

    def one(c: Column, i: Column) -> Column:
        # Each run of 31 places gets a fresh hash, so long secrets do not repeat.
        source = F.sha2(F.concat_ws("|", seed, F.floor(i / 31)), 512)
        letter = F.when(hexadecimal, _draw(source, i, 6)).otherwise(_draw(source, i, 26))
        return (
            F.when(c.rlike("[0-9]"), _draw(source, i, 10).cast("string"))
            .when(c.rlike("[a-z]"), F.char(letter + 97))
            .when(c.rlike("[A-Z]"), F.char(letter + 65))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(model, ""), one), "")


def _surrogate(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """The surrogate identity for one draw.

    From the second or third draw on, names, mail names and secrets grow by a character or syllable a
    draw, so that there are always more surrogates than identities.
    """
    grown = F.repeat(F.lit("0"), F.greatest(attempt - 1, F.lit(0)))
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, attempt.cast("string")), 512)
    local, domain = F.split_part(identity, F.lit("@"), F.lit(1)), F.split_part(identity, F.lit("@"), F.lit(2))
    house = F.sha2(F.concat_ws("|", F.lit(key), domain), 512)
    email = F.concat(_letters(F.concat(local, grown), seed), F.lit("@mail"), _draw(house, 0, 10_000).cast("string"), F.lit(".example.com"))
    secret = F.when(identity.rlike(_whole("secret")), F.concat(F.substring(identity, 1, 4), _letters(F.substring(identity, 5, 200), seed)))
    # A card keeps its first digit and ends in the check digit that makes the number valid.
    body = F.concat(F.substring(identity, 1, 1), _letters(F.substring(identity, 2, 14), seed))
    total = F.aggregate(
        F.transform(F.split(body, ""), lambda c, i: F.when(i % 2 == 0, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5)).otherwise(c.cast("int")).cast("int")),
        F.lit(0), lambda a, d: a + d,
    )
    card = F.concat(body, ((10 - total % 10) % 10).cast("string"))
    address = F.concat_ws(".", *[(_draw(seed, i, 223) + 1).cast("string") for i in range(4)])
    script, gender = F.split_part(identity, F.lit("|"), F.lit(2)), F.split_part(identity, F.lit("|"), F.lit(1))
    gender = F.when(gender != "any", gender).when(_draw(seed, 9, 2) == 0, "male").otherwise("female")

    def pick(words: str, at: int) -> Column:
        return F.element_at(F.array(*map(F.lit, words.split())), _draw(seed, at, 16) + 1)

    given, surname = F.lit(None), F.lit(None)
    for (s, g), names in _GIVEN.items():
        more = [F.when(attempt >= i - 1, pick(_SYLLABLES[s], i)).otherwise("") for i in range(1, 9)]
        built = F.initcap(F.concat(pick(_SYLLABLES[s], 9), *more, F.lit(_ENDINGS[s, g])))
        given = F.when((script == s) & (gender == g), F.when(attempt == 0, pick(names, 0)).otherwise(built)).otherwise(given)
    for s, parts in _SYLLABLES.items():
        more = [F.when(attempt >= i - 4, pick(parts, i)).otherwise("") for i in range(5, 13)]
        surname = F.when(script == s, F.initcap(F.concat(*[pick(parts, i) for i in range(1, 5)], *more))).otherwise(surname)
    # The remainder of an account number by 97, its country and check digits at the end, is 1.
    inner = _letters(F.substring(identity, 5, 40), seed)
    rest = F.aggregate(
        F.split(F.concat(inner, F.substring(identity, 1, 2), F.lit("00")), ""),
        F.lit(0), lambda a, c: F.when(c.rlike("[0-9]"), (a * 10 + c.try_cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97),
    )
    account = F.concat(F.substring(identity, 1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), inner)
    # Letters beyond ASCII count as "a" in the model of a secret.
    model = F.concat(F.regexp_replace(identity, r"[\p{L}\p{N}&&[^A-Za-z0-9]]", "a"), grown)
    return (
        F.when(kind == "email", email).when(kind == "card", card).when(kind == "address", address).when(kind == "person", surname)
        .when(kind == "given", given).when(kind == "account", account)
        .when(kind == "secret", F.coalesce(secret, _letters(model, seed)))
        .when(kind == "phone", F.concat((_draw(seed, 30, 8) + 2).cast("string"), _letters(F.substring(identity, 2, 20), seed)))
        .otherwise(_letters(identity, seed))
    )


def _formatted(entity: Column, part: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of this occurrence: its punctuation and country code, or its title."""
    signs = F.split(surrogate, "")
    filled = F.when(kind == "account", "[0-9A-Z]").otherwise("[0-9]")
    code = F.length(F.regexp_replace(entity, F.when(kind == "account", " ").otherwise(r"\D"), F.lit(""))) - F.length(surrogate)
    spread = F.aggregate(
        F.split(entity, ""),
        F.struct(F.lit("").alias("text"), (-code).alias("next")),
        lambda a, c: F.when(F.rlike(c, filled), F.struct(F.concat(a["text"], F.coalesce(F.get(signs, a["next"]), c)).alias("text"), (a["next"] + 1).alias("next"))).otherwise(
            F.struct(F.concat(a["text"], c).alias("text"), a["next"].alias("next"))
        ),
    )["text"]
    before = F.when(part == 0, F.regexp_extract(entity, rf"^{_TITLE} ", 0)).otherwise(" ")
    return F.when(kind.isin("phone", "card", "social", "account"), spread).when(kind.isin("person", "given"), F.concat(before, surrogate)).otherwise(surrogate)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each distinct (kind, identity): (kind, identity, surrogate).

    After each draw, identities that share a surrogate draw again except the smallest,
    as do those whose surrogate is a real identity of the corpus.  An identity without
    letters and digits, such as a masked password, hides nothing and stays as it is.
    """
    every = entities.select("kind", "identity").distinct()
    telling = F.col("identity").rlike(r"[\p{L}\p{N}]")
    masks = every.filter(~telling).withColumn("surrogate", F.col("identity"))
    known = every.filter(telling).withColumn("attempt", F.lit(0))
    known = known.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), key)).checkpoint()
    # A real given name may stand for another one, as the surname beside it is never real.
    real = known.filter("kind != 'given'").select("kind", F.when(F.col("kind") == "person", F.substring_index("identity", "|", -1)).otherwise(F.col("identity")).alias("surrogate")).distinct()
    while True:
        shared = known.groupBy("kind", "surrogate").agg(F.min("identity").alias("keeps"), F.count("*").alias("n")).filter("n > 1")
        again = known.join(shared, ["kind", "surrogate"]).filter("identity != keeps").select("kind", "identity")
        again = again.union(known.join(real, ["kind", "surrogate"], "left_semi").select("kind", "identity")).distinct().withColumn("again", F.lit(1)).checkpoint()
        if not again.head(1):
            return known.select("kind", "identity", "surrogate").union(masks)
        known = known.join(again, ["kind", "identity"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again")
        drawn = _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), key)
        known = known.withColumn("surrogate", drawn).checkpoint()


def _settled(parts: DataFrame) -> DataFrame:
    """Every (kind, identity) with the identity that it goes by.

    A given name whose title tells no gender goes by the gender that it has most often in the corpus.
    """
    every = parts.groupBy("kind", "identity").agg(F.count("*").alias("n"))
    untold = F.concat(F.lit("any|"), F.substring_index("identity", "|", -2))
    told = every.filter("kind = 'given' AND identity NOT LIKE 'any|%'").groupBy("kind", untold.alias("identity"))
    told = told.agg(F.max_by("identity", F.struct("n", "identity")).alias("told"))
    return every.join(told, ["kind", "identity"], "left").select("kind", "identity", F.coalesce("told", "identity").alias("settled"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity replaced in ``text_col``; other columns and texts stay as they are.

    A person is found by a title, and in the same text by the full name alone.  Null and empty
    texts have no entities; long ones are read whole.  Equal texts get equal results, so repeated
    rows stay equal.  The same ``key`` gives the same surrogates for the same corpus.  Texts
    without entities are not shuffled.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    hint = text.rlike(_HINT) | text.contains("AKIA") | text.contains("ASIA") | text.rlike(PATTERNS["person"])
    dirty = F.coalesce(hint & text.rlike(ANY), F.lit(False))
    found = docs.filter(dirty).select(F.sha2(text, 256).alias("text_id"), F.regexp_extract_all(text, _own_pattern(text), F.lit(0)).alias("found"))
    found = found.dropDuplicates(["text_id"]).select("text_id", F.posexplode("found").alias("place", "entity"))
    found = found.withColumn("whole", _kind(F.col("entity")))
    found = found.select("text_id", "place", "entity", F.inline(_parts(F.col("entity"), F.col("whole")))).checkpoint()
    settled = _settled(found).checkpoint()
    surrogates = assign_surrogates(settled.select("kind", F.col("settled").alias("identity")), key)
    surrogates = settled.join(surrogates.withColumnRenamed("identity", "settled"), ["kind", "settled"]).drop("settled")
    new = _formatted(F.col("entity"), F.col("part"), F.col("kind"), F.col("surrogate"))
    chosen = found.join(surrogates, ["kind", "identity"]).select("text_id", F.struct("place", "part", new.alias("new")).alias("new"))
    lists = chosen.groupBy("text_id").agg(F.array_sort(F.collect_list("new")).alias("new"))
    # The columns of ``docs`` travel as one struct, so that none can clash with those used here.
    rows = docs.filter(dirty).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.sha2(text, 256).alias("text_id"), text.alias("text"))

    def filled(gaps: Column) -> Column:
        """The text between the entities, each gap followed by the parts of its entity."""
        pieces = F.transform("new", lambda x: F.concat(F.when(x["part"] == 0, F.get(gaps, x["place"])).otherwise(""), x["new"]))
        return F.concat(F.array_join(pieces, ""), F.element_at(gaps, -1))

    # A lambda over the one list of gaps splits each text once.
    gaps = F.array(F.split(F.col("text"), _own_pattern(F.col("text")), -1))
    changed = rows.join(lists, "text_id").select("row", F.element_at(F.transform(gaps, filled), 1).alias("changed"))
    changed = changed.select(*[(F.col("changed") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
    return docs.filter(~dirty).unionByName(changed)
