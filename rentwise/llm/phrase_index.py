"""A positional inverted index that finds benchmark passages in a training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.storage import stored
from rentwise.llm.text import ascii_lower

#: What parts words once A-Z are lower-cased: all of ASCII but a-z and digits.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null.

    Splitting texts between words takes a fraction of the time of extracting word by word.
    """
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (``term``, ``text_key``, ``at``) of all ``docs`` for the given ``terms``.

    ``text_key`` is the text's hash, so rows need no unique id; ``at`` counts words
    from 0.  Each partition writes a segment of its own, sorted by term, so nothing
    is shuffled and a search reads only the parts that hold its terms.  Words that no
    test item uses can't take part in a match and are left out.
    """
    words = docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(words_of(F.col("text"))).alias("at", "term"))
    postings = words.join(terms.select("term"), "term", "left_semi")
    return stored(postings.select("term", "text_key", "at").sortWithinPartitions("term"), "postings")


def _item_windows(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """Each item with its ``words`` and, for each of its windows, the two rarest words' places.

    ``leads`` holds (first, second) for each window; an item of fewer words is one
    window, and one of a single word has it twice.
    """
    terms = items.select("item_id", "words", F.posexplode("words").alias("place", "term"))
    counted = terms.join(frequencies, "term", "left").groupBy("item_id", "words").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("places")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - window))

    def rarest(start: Column) -> Column:
        inside = F.slice("places", start + 1, window)
        order = F.array_sort(F.transform(inside, lambda p: F.struct(p["uses"].alias("uses"), p["place"].alias("place"))))
        return F.struct(
            order[0]["place"].alias("first"), F.coalesce(F.get(order, F.lit(1)), order[0])["place"].alias("second")
        )

    return counted.select("item_id", "words", F.transform(starts, rarest).alias("leads"))


def _candidates(index: DataFrame, items: DataFrame, slack: int) -> DataFrame:
    """Where items may lie in texts: ``text_key``, ``item_id`` and ``shift`` (the place of the item's word 0).

    Only the lists of each window's two rarest words are read.  Offset by the word's
    place in the item, both name the same shift where the window occurs exactly; other
    shifts are dropped.  With ``slack``, each word may be that far from its place, so
    the two shifts differ by up to twice as much, and the window may begin up to
    ``slack`` words before or after either.
    """
    reach = 2 * slack
    leading = F.array_distinct(F.flatten(F.transform("leads", lambda p: F.array(p["first"], p["second"]))))
    places = items.select("item_id", "words", F.explode(leading).alias("place"))
    # Stored, so that the planner sees how little it is beside the postings.
    lists = stored(places.select("item_id", "place", F.get("words", F.col("place")).alias("term")), "leading-terms")
    found = index.join(lists, "term").select("text_key", "item_id", "place", (F.col("at") - F.col("place")).alias("shift"))
    # Shifts up to ``reach`` apart share a cell of that width or the next one's overlap with it.
    cell = F.floor(F.col("shift") / (reach + 1))
    cells = F.explode(F.array(cell, cell + 1)) if slack else cell
    grouped = (
        found.withColumn("cell", cells)
        .groupBy("text_key", "item_id", "cell")
        .agg(F.collect_set(F.struct("place", "shift")).alias("hits"))
        .join(items.select("item_id", "leads"), "item_id")
    )

    def is_led(hit: Column) -> Column:
        def has_second(lead: Column) -> Column:
            return (lead["first"] == hit["place"]) & F.exists(
                "hits", lambda h: (h["place"] == lead["second"]) & (F.abs(h["shift"] - hit["shift"]) <= reach)
            )

        return F.exists("leads", has_second)

    shifts = F.transform(F.filter("hits", is_led), lambda h: h["shift"])
    if slack:
        shifts = F.flatten(F.transform(shifts, lambda shift: F.sequence(shift - slack, shift + slack)))
    return grouped.select("text_key", "item_id", F.explode(F.array_distinct(shifts)).alias("shift")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Find where windows of ``window`` consecutive words of benchmark items occur in documents.

    ``benchmark`` has ``item_id`` and ``text``; an item of fewer words, but not none,
    is one window.  Returns a row for each document: ``doc`` (the whole input row),
    ``n_words`` and ``matches``, an array of (``item_id``, ``item_at``, ``doc_at``,
    ``length``, ``exact``).  An exact match has the same words in the same order.
    With ``slack``, windows also match in proximity: each word lies within ``slack``
    words of its place, ``doc_at`` being where the window would begin; a window may so
    match from several neighbouring places.  Null texts
    have no words and no matches; items with a null id are searched like others.

    The index gives the places that hold a window's two rarest words; these few are
    then compared with the document's own words.  Documents are joined with at most
    one row for each text, so copies of a text are no burden.
    """
    items = stored(
        benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct(), "items"
    )
    terms = stored(items.select(F.explode("words").alias("term")).distinct(), "item-terms")
    index = build_index(docs, terms)
    frequencies = stored(index.groupBy("term").agg(F.count("*").alias("uses")), "term-uses")
    # Items are told apart by their hash from here on, as ids may be null or repeated.
    named = items.select(F.col("item_id").alias("name"), F.xxhash64("item_id", "words").alias("item_id"), "words")
    windows = stored(_item_windows(named.drop("name"), frequencies, window), "item-windows")
    places = (
        _candidates(index, windows, slack)
        .join(named, "item_id")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct(F.col("name").alias("item_id"), "words", "shift")).alias("places"))
    )
    places = stored(places, "passage-places")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"))
    joined = rows.join(places.hint("merge"), rows.key == places.text_key, "left").withColumn(
        "doc_words", words_of(F.col("doc.text"))
    )

    def matches(place: Column) -> Column:
        length = F.least(F.size(place["words"]), F.lit(window))
        starts = F.sequence(F.lit(0), F.size(place["words"]) - length)

        def compare(start: Column) -> Column:
            at = place["shift"] + start
            own = F.slice(place["words"], start + 1, length)
            exact = (at >= 0) & (F.slice("doc_words", F.greatest(at, F.lit(0)) + 1, length) == own)
            near = exact
            if slack:
                near = exact | F.forall(
                    F.transform(own, lambda word, i: F.struct(word.alias("word"), (at + i).alias("at"))),
                    lambda w: F.array_contains(
                        F.slice(
                            "doc_words",
                            F.greatest(w["at"] - slack, F.lit(0)) + 1,
                            F.greatest(w["at"] + slack + 1 - F.greatest(w["at"] - slack, F.lit(0)), F.lit(0)),
                        ),
                        w["word"],
                    ),
                )
            return F.struct(
                place["item_id"].alias("item_id"), start.alias("item_at"), at.alias("doc_at"), length.alias("length"),
                exact.alias("exact"), near.alias("near"),
            )

        return F.filter(F.transform(starts, compare), lambda m: m["near"])

    found = F.coalesce(F.flatten(F.transform("places", matches)), F.array())
    return joined.select(
        "doc",
        F.size("doc_words").cast("long").alias("n_words"),
        F.transform(found, lambda m: m.dropFields("near")).alias("matches"),
    )
