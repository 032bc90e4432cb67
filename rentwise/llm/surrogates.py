"""Replacement of personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.storage import stored

_MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа"
_TITLE = rf"(?:{_FEMALE}|{_MALE}|Dr|Prof)\.? "

#: A part of a name, without a possessive ending.
_NAME = r"\p{Lu}(?:\p{L}|-(?=\p{L})|'(?![sS]?(?!\p{L})))+"
#: A word that may repeat a name; a lower-case word tied to it by a hyphen isn't part of it.
_MENTION = r"(?<!\p{L})\p{Lu}(?:\p{L}|-(?=\p{Lu})|'(?![sS]?(?!\p{L})))+"

#: What is detected, the first matching kind first.  Each pattern matches a whole entity with its lead-in.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:password|passwd|token|secret|api[_-]?key)\s?[=:]\s?[\"']?[A-Za-z0-9+/_-]{8,}",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
    "tax_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "name": rf"\b{_TITLE}{_NAME}(?: {_NAME}){{0,2}}",
}
_ANY = "|".join(KINDS.values())
NAME_KINDS = ("given", "given_male", "given_female", "surname")
#: Draws after which a surrogate of fixed length may grow, as its kind is running out of free ones.
FIXED_ATTEMPTS = 20

#: Syllables of made-up names, and their endings by part and gender.
_SYLLABLES = {
    "latin": "ba be di do fa ga ka le lo ma mi ne no ra ri sa ta te to va",
    "cyrillic": "ба бе ди до фа га ка ле ло ма ми не но ра ри са та те то ва",
}
_ENDINGS = {
    "latin": {"given_male": "lan", "given_female": "lia", "given": "ren", "surname": "ner"},
    "cyrillic": {"given_male": "лан", "given_female": "лия", "given": "рен", "surname": "нер"},
}


def _text_key() -> Column:
    """128 bits, so that no two texts of a corpus share them."""
    return F.unhex(F.md5("text"))


def _pieces(match: Column) -> Column:
    """The entities in a match: the text before each (``lead``), its ``kind`` and ``value``."""

    def one(lead: Column, kind: Column, value: Column) -> Column:
        return F.struct(lead.alias("lead"), kind.alias("kind"), value.alias("value"))

    kind = F.coalesce(*[F.when(match.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in KINDS.items()], F.lit("card"))
    secret_lead = r"^([^=:]*[=:]\s?[\"']?)(.*)$"
    title = F.regexp_extract(match, f"^({_TITLE})", 1)
    gender = (
        F.when(title.rlike(f"^(?:{_FEMALE})\\b"), "given_female").when(title.rlike(f"^(?:{_MALE})\\b"), "given_male").otherwise("given")
    )
    names = F.split(F.regexp_replace(match, f"^{_TITLE}", ""), " ")
    parts = F.transform(
        names,
        lambda name, i: one(F.when(i == 0, title).otherwise(" "), F.when(i == F.size(names) - 1, "surname").otherwise(gender), name),
    )
    return (
        F.when(kind == "name", parts)
        .when(kind == "secret", F.array(one(F.regexp_extract(match, secret_lead, 1), kind, F.regexp_extract(match, secret_lead, 2))))
        .otherwise(F.array(one(F.lit(""), kind, match)))
    )


def _canonical(kind: Column, value: Column) -> Column:
    """One spelling for all ways to write an entity."""
    return (
        F.when(kind.isin("card", "phone", "tax_id", "iban"), F.regexp_replace(value, "[^A-Za-z0-9]", ""))
        .when(kind.isin("secret", "access_key", "ip"), value)
        .otherwise(F.lower(value))
    )


def _chars(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.substring(text, i, F.lit(1)))


def _swap(text: Column, stream: Column) -> Column:
    """Replace each ASCII letter and digit by one of its class, drawn from a stream of hex digits."""
    letters = F.when(text.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def swap(char: Column, i: Column) -> Column:
        drawn = F.conv(F.substring(stream, i % 64 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        return (
            F.when(char.rlike("^[0-9]$"), (drawn % 10).cast("string"))
            .when(char.rlike("^[a-z]$"), F.char(drawn % letters + 97))
            .when(char.rlike("^[A-Z]$"), F.char(drawn % 26 + 65))
            .otherwise(char)
        )

    return F.when(F.char_length(text) > 0, F.array_join(F.transform(_chars(text), swap), "")).otherwise(text)


def _luhn_digit(body: Column) -> Column:
    """The digit that makes a card number valid."""

    def weigh(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(i % 2 == 0, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    total = F.aggregate(F.transform(F.reverse(_chars(body)), weigh), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _iban_digits(country: Column, account: Column) -> Column:
    """The two check digits that make an account number valid."""

    def add(rest: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + F.ascii(char) - 55) % 97

    rest = F.aggregate(_chars(F.concat(account, country, F.lit("00"))), F.lit(0), add)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _draw(key: str, kind: Column, canonical: Column, attempt: Column) -> Column:
    """The surrogate of a canonical entity; another one for each attempt.

    Names and addresses grow with each attempt.  Other kinds keep their length as long
    as it leaves room: from attempt ``FIXED_ATTEMPTS`` on they grow too.
    """

    def stream(of: Column, draw: Column) -> Column:
        return F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), kind, of, draw, F.lit(i)), 256) for i in range(4)])

    own = stream(canonical, attempt)
    numbers = [F.conv(F.substring(own, 4 * i + 1, 4), 16, 10).cast("int") for i in range(4)]
    swapped = _swap(canonical, own)
    domain = F.regexp_extract(canonical, r"@([^.]+)", 1)
    host = _swap(domain, stream(F.regexp_extract(canonical, "@(.+)$", 1), F.lit("domain")))
    email = F.concat(_swap(F.regexp_extract(canonical, "^([^@]+)@", 1), own), F.substring(own, F.lit(1), attempt), F.lit("@"), host, F.lit(".example"))
    account = F.substring(swapped, F.lit(5), F.char_length(canonical))
    card = F.concat(F.substring(canonical, 1, 1), F.substring(swapped, F.lit(2), F.char_length(canonical) - 2))
    script = F.when(canonical.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def name(alphabet: str) -> Column:
        syllables = F.array(*map(F.lit, _SYLLABLES[alphabet].split()))
        ending = F.coalesce(*[F.when(kind == part, end) for part, end in _ENDINGS[alphabet].items()])
        drawn = F.transform(
            F.sequence(F.lit(0), F.least(attempt, F.lit(30)) + 1),
            lambda i: F.get(syllables, F.conv(F.substring(own, i * 4 + 1, F.lit(4)), 16, 10).cast("int") % F.size(syllables)),
        )
        return F.concat(F.array_join(drawn, ""), ending)

    drawn = (
        F.when(kind == "email", email)
        .when(kind == "ip", F.concat_ws(".", numbers[0] % 223 + 1, *(n % 256 for n in numbers[1:])))
        .when(kind == "card", F.concat(card, _luhn_digit(card)))
        .when(kind == "phone", F.concat(F.substring(canonical, 1, 1), F.substring(swapped, F.lit(2), F.char_length(canonical))))
        .when(kind == "access_key", F.concat(F.lit("AKIA"), F.substring(swapped, 5, 16)))
        .when(kind == "iban", F.concat(F.substring(canonical, 1, 2), _iban_digits(F.substring(canonical, 1, 2), account), account))
        .when(kind.isin("secret", "tax_id"), swapped)
        .when(script == "cyrillic", name("cyrillic"))
        .otherwise(name("latin"))
    )
    more = F.substring(own, F.lit(1), F.greatest(attempt - FIXED_ATTEMPTS + 1, F.lit(0)))
    return F.when(kind.isin("email", *NAME_KINDS), drawn).otherwise(F.concat(drawn, more))


def _in_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Write a surrogate the way its original was written: separators, capitals."""

    def place(state: Column, char: Column) -> Column:
        taken = char.rlike("^[A-Za-z0-9]$")
        used = state["used"] + F.when(taken, 1).otherwise(0)
        return F.struct(
            F.concat(state["out"], F.when(taken, F.substring(surrogate, used, F.lit(1))).otherwise(char)).alias("out"), used.alias("used")
        )

    woven = F.aggregate(
        _chars(value),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("used")),
        place,
        lambda s: F.concat(s["out"], F.substring(surrogate, s["used"] + 1, F.char_length(surrogate))),
    )
    written = F.when(kind.isin("card", "phone", "tax_id", "iban"), woven).otherwise(surrogate)
    free_case = kind.isin("email", *NAME_KINDS)
    shouted = (value == F.upper(value)) & (F.char_length(value) > 1)
    return (
        F.when(free_case & shouted, F.upper(written)).when(free_case & (kind != "email"), F.initcap(written)).otherwise(written)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct entity (``kind``, ``canonical``) its own ``surrogate``.

    A surrogate that two entities drew, or that is itself an entity of the corpus,
    is a collision: the entity that sorts first keeps a shared one, all others draw
    again, until no collision is left.  Only distinct entities are compared.  Each draw
    of names and addresses is longer than the last, and so are those of the other
    kinds once they run out of free ones, so the draws end.
    """
    kind, canonical, attempt = F.col("kind"), F.col("canonical"), F.col("attempt")
    drawn = entities.select("kind", "canonical").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = stored(drawn.withColumn("surrogate", _draw(key, kind, canonical, attempt)), "surrogates")
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("canonical").alias("owner"))
        real = drawn.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("is_real"))
        checked = drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = (F.col("owner") != canonical) | F.col("is_real").isNotNull()
        checked = stored(checked.select("kind", "canonical", "surrogate", "attempt", again.alias("again")), "surrogates")
        if checked.where("again").isEmpty():
            return checked.select("kind", "canonical", "surrogate")
        drawn = checked.select("kind", "canonical", (attempt + F.col("again").cast("int")).alias("attempt"))


def _with_gender(entities: DataFrame) -> DataFrame:
    """Give names after a title without gender the gender that they have elsewhere.

    It is that of a gendered title of the same name in the same text, or else in most
    of the corpus, so that a person keeps one surrogate under all titles.
    """
    name = F.lower("value")
    gendered = entities.where(F.col("kind").isin("given_male", "given_female"))
    in_text = gendered.groupBy(F.col("text_key").alias("by_text"), name.alias("text_name")).agg(F.max("kind").alias("text_kind"))
    uses = gendered.groupBy(name.alias("corpus_name"), "kind").agg(F.count("*").alias("uses"))
    in_corpus = uses.groupBy("corpus_name").agg(F.max(F.struct("uses", "kind"))["kind"].alias("corpus_kind"))
    neutral = entities.where("kind = 'given'")
    found = neutral.join(in_text, (F.col("text_key") == F.col("by_text")) & (name == F.col("text_name")), "left").join(
        in_corpus, name == F.col("corpus_name"), "left"
    )
    resolved = found.withColumn("kind", F.coalesce("text_kind", "corpus_kind", "kind")).select(entities.columns)
    return entities.where("kind <> 'given'").unionByName(resolved)


def _replace_mentions(docs: DataFrame, names: DataFrame) -> DataFrame:
    """Replace untitled mentions of a text's own ``names`` (``text_key``, ``kind``, ``value``, ``surrogate``).

    Returns ``text_key``, ``between`` (the text around the entities, piece by piece)
    and ``n_mentions`` for each distinct text with a titled name.  A word that is
    both a given name and a surname in a text counts as the surname.
    """
    known = names.groupBy("text_key", F.lower("value").alias("name")).agg(F.max(F.struct("kind", "surrogate"))["surrogate"].alias("surrogate"))
    texts = docs.where(F.col("text").rlike(KINDS["name"])).select(_text_key().alias("text_key"), "text").dropDuplicates(["text_key"])
    gaps = texts.select("text_key", F.posexplode(F.split("text", _ANY, -1)).alias("gap", "between"))
    split = gaps.select(
        "text_key", "gap", F.split("between", _MENTION, -1).alias("lead"), F.regexp_extract_all("between", F.lit(_MENTION), F.lit(0)).alias("word")
    )
    words = split.select("text_key", "gap", F.posexplode(F.arrays_zip("lead", "word")).alias("place", "pair")).select(
        "text_key", "gap", "place", "pair.*", F.lower("pair.word").alias("name")
    )
    written = F.coalesce(_in_format(F.lit("surname"), F.col("word"), F.col("surrogate")), "word", F.lit(""))
    pieces = F.array_sort(F.collect_list(F.struct("place", F.concat("lead", written).alias("written"))))
    filled = (
        words.join(known, ["text_key", "name"], "left")
        .groupBy("text_key", "gap")
        .agg(F.array_join(pieces["written"], "").alias("between"), F.count("surrogate").alias("mentions"))
    )
    return filled.groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("gap", "between")))["between"].alias("between"), F.sum("mentions").alias("n_mentions")
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities of ``KINDS`` in all texts by surrogates.

    The same entity gets the same surrogate wherever and however it is written, and
    different ones get different ones; another ``key`` gives other surrogates.
    Separators, capitals, the script and, after a title, the gender of a name are
    kept; card numbers stay valid; e-mail addresses go to a reserved domain.  A name is
    found after a title, and then wherever the same text repeats a part of it.  All
    titles of a name lead to the same surrogate, unless they differ in gender.
    Returns ``doc`` (the input row with its new ``text``) and ``n_replaced``.  Null
    texts stay null, texts without entities as they are.  Repeated rows each get the
    same text, and very long texts are replaced as a whole.

    Entities are found once for each text and brought back by the text's hash, in
    one row for each distinct text.
    """
    text_key = _text_key().alias("text_key")
    found = docs.select(text_key, F.posexplode(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))).alias("at", "match"))
    parts = found.distinct().select("text_key", "at", F.posexplode(_pieces(F.col("match"))).alias("part", "piece"))
    entities = stored(parts.select("text_key", "at", "part", "piece.*"), "titled-entities")
    entities = stored(_with_gender(entities), "entities")
    values = entities.select("kind", "value").distinct().withColumn("canonical", _canonical(F.col("kind"), F.col("value")))
    values = stored(values, "entity-values")
    written = F.concat("lead", _in_format(F.col("kind"), F.col("value"), F.col("surrogate")))
    forms = stored(values.join(assign_surrogates(values, key), ["kind", "canonical"]).drop("canonical"), "surrogate-forms")
    named = entities.where(F.col("kind").isin(*NAME_KINDS)).join(forms, ["kind", "value"])
    replaced = (
        entities.join(forms, ["kind", "value"])
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("at", "part", written.alias("written")))).alias("parts"))
    )
    replaced = stored(replaced.join(_replace_mentions(docs, named), "text_key", "left"), "replacements")

    rows = docs.select(F.struct("*").alias("doc"), _text_key().alias("row_key"))
    joined = rows.join(replaced.hint("merge"), rows.row_key == replaced.text_key, "left").withColumn(
        "gaps", F.when(F.col("parts").isNotNull(), F.coalesce("between", F.split(F.col("doc.text"), _ANY, -1)))
    )
    # Each entity's first part follows the text before it.
    filled = F.transform("parts", lambda p: F.concat(F.when(p["part"] == 0, F.get("gaps", p["at"])).otherwise(""), p["written"]))
    text = F.when(F.col("parts").isNull(), F.col("doc.text")).otherwise(
        F.concat(F.array_join(filled, ""), F.element_at("gaps", -1))
    )
    count = F.size(F.filter(F.coalesce("parts", F.array()), lambda p: p["part"] == 0)) + F.coalesce("n_mentions", F.lit(0))
    return joined.select(F.col("doc").withField("text", text).alias("doc"), count.cast("long").alias("n_replaced"))
