"""Grouping of spelling variants by the rotations of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.storage import stored
from rentwise.llm.text import ascii_lower

#: Stands at a word's end, so that a rotation tells where the word begins; words must not hold it.
TERMINATOR = "\0"
#: Runs of Latin letters.
_WORD = "[A-Za-z\u00C0-\u00FF]+"


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and each ``word`` of every text, A-Z lower-cased; null texts have none."""
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of enough characters that are frequent enough."""
    long_enough = words.where(F.char_length("word") >= least_chars)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _rotations(word: Column, n: Column) -> Column:
    """All rotations of a terminator-marked word, each as the prefix range it belongs to.

    At each letter one rotation ends with that letter.  Without it (``longer``), it is
    the range of all words that differ there in one letter or lack it.  A whole
    rotation (not ``longer``) names the range that the word itself, one letter short,
    falls in.  ``counts`` is false for all but the last of equal adjacent letters, as
    deleting any of them gives the same word.
    """

    def entry(start: Column, longer: bool) -> Column:
        skipped = 1 if longer else 0
        before, after = F.substring(word, F.lit(1), start), F.substring(word, start + skipped + 1, F.char_length(word))
        repeats = F.substring(word, start + 1, F.lit(1)) == F.substring(word, start + 2, F.lit(1))
        return F.struct(
            F.concat(after, F.lit(TERMINATOR), before).alias("range"),
            F.lit(longer).alias("longer"),
            (F.lit(True) if not longer else ~repeats).alias("counts"),
            (-n).alias("rank"),
            word.alias("word"),
        )

    length = F.char_length(word)
    places = F.sequence(F.lit(0), length)
    return F.concat(
        F.transform(F.slice(places, 1, length), lambda at: entry(at, True)), F.transform(places, lambda at: entry(at, False))
    )


def near_words(words: DataFrame) -> DataFrame:
    """How many near words each of ``words`` (``word``, ``n``) has, and the most frequent of them.

    Words are near if they differ by one inserted, deleted or replaced character.
    Returns ``word``, ``n``, ``n_near`` and ``best`` (``rank``, the negative count,
    and ``word``; ties go to the first in code-point order; null without near words).

    A range holds at most one word for each letter and one without, so a group is
    bounded by the alphabet.  Each of its words takes the count and the best of the
    others; no pairs are made.
    """
    entries = words.select(F.explode(_rotations(F.col("word"), F.col("n"))).alias("entry")).select("entry.*")
    own = F.struct("rank", "word", "counts")
    ranges = (
        entries.groupBy("range")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("longer"), own))).alias("longer"),
            F.max(F.when(~F.col("longer"), own)).alias("shorter"),
        )
        .where(F.size("longer") + F.col("shorter").isNotNull().cast("int") > 1)
    )
    shorter = F.col("shorter")

    def ranked(entry: Column) -> Column:
        return F.struct(entry["rank"].alias("rank"), entry["word"].alias("word"))

    def found(entry: Column, n_near: Column, best: Column) -> Column:
        return F.struct(entry["word"].alias("word"), (-entry["rank"]).alias("n"), n_near.cast("long").alias("n_near"), best.alias("best"))

    def of_longer(entry: Column) -> Column:
        other = F.when(F.get("longer", F.lit(0))["word"] == entry["word"], F.get("longer", F.lit(1))).otherwise(F.get("longer", F.lit(0)))
        lacks = shorter.isNotNull() & entry["counts"]
        others = F.array_compact(F.array(F.when(other.isNotNull(), ranked(other)), F.when(lacks, ranked(shorter))))
        return found(entry, F.size("longer") - 1 + lacks.cast("int"), F.array_min(others))

    once = F.filter("longer", lambda entry: entry["counts"])
    of_shorter = found(shorter, F.size(once), F.when(F.size(once) > 0, ranked(F.get(once, F.lit(0)))))
    members = F.concat(F.transform("longer", of_longer), F.when(shorter.isNotNull(), F.array(of_shorter)).otherwise(F.array()))
    near = ranges.select(F.explode(members).alias("member")).select("member.*")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(near.schema["best"].dataType).alias("best"))
    return near.unionByName(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Link each of ``words`` (``word``, ``n``) to the spelling that it most likely stands for.

    A word's ``form`` is its most frequent near word, if that is at least ``ratio``
    times as frequent; ``root`` is where a chain of forms ends, the word itself if
    it has none.  Returns also ``n``, ``n_near`` and ``form_n``.  Rows with a null
    word or count are left out, and the counts of a repeated word are summed up.

    Counts grow with each link, so chains end.  Each round doubles how far a word
    looks ahead, and is stored.
    """
    once = stored(words.dropna().groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    near = near_words(once)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(near.select("word", "n", "n_near", F.when(is_form, F.col("best")).alias("form")), "word-forms")
    links = stored(forms.where("form is not null").select("word", F.col("form.word").alias("root")), "word-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "word-roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(links, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("form.rank")).alias("form_n")
    )
