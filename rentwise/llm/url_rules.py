"""Allow and block rules for web addresses, by host and path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.storage import stored
from rentwise.llm.text import ascii_lower

#: Hex digits of an expression's digest that the join goes by; the rest is compared after it.
SHORT_DIGITS = 8
_ADDRESS = "://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, "[.]", -1))


def _folders(path: Column) -> Column:
    return F.size(F.split(path, "/", -1)) - 1


def _folder(path: Column, depth: Column) -> Column:
    """A path up to and with its slash number ``depth``; empty for 0."""
    return F.when(depth > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))).otherwise("")


def _expressions(host: Column, path: Column, most_labels: Column, most_folders: Column) -> Column:
    """Every ending of the host joined to every leading folder of the path, as far as any rule reaches."""
    endings = F.transform(
        F.sequence(F.lit(1), F.least(_labels(host), most_labels)),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    folders = F.transform(F.sequence(F.lit(0), F.least(_folders(path), most_folders)), lambda n: _folder(path, n))
    return F.flatten(F.transform(endings, lambda ending: F.transform(folders, lambda folder: F.concat(ending, F.lit("\0"), folder))))


def _digested(rows: DataFrame, expression: Column) -> DataFrame:
    digest = F.sha2(expression, 256)
    return rows.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, SHORT_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every page by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the address's path begins with the rule's.  The longest rule, by
    the characters of host and path, wins; of equally long ones, the one whose
    host is longest, then the greatest verdict in text order.  Returns ``page`` (the whole input row), ``host``,
    ``path``, ``rule`` (host and path of the winner, else null) and ``verdict`` (the
    winner's, else ``default``).

    Each distinct address is expanded into host endings and leading folders, no
    further than the longest rule reaches.  These meet the rules by a short prefix of their
    digests; the whole digest and the rest of the path are compared afterwards.
    Null addresses and those without ``://`` have an empty host and path, and get the
    default, as do all pages without rules.  Rules with a null column or without a
    host are left out.  Repeated pages each get their row.
    """
    usable = rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    usable = usable.dropna().where("rule_host <> ''").distinct()
    folder = _folder(F.col("rule_path"), _folders(F.col("rule_path")))
    # Stored, so that the planner broadcasts the rules only where they are few.
    keyed = stored(_digested(usable, F.concat("rule_host", F.lit("\0"), folder)), "url-rules")
    reach = keyed.agg(
        F.coalesce(F.max(_labels(F.col("rule_host"))), F.lit(1)).alias("most_labels"),
        F.coalesce(F.max(_folders(F.col("rule_path"))), F.lit(0)).alias("most_folders"),
    )
    rows = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = rows.select("host", "path").distinct().crossJoin(F.broadcast(reach))
    expanded = addresses.select(
        "host", "path", F.explode(_expressions(*map(F.col, ("host", "path", "most_labels", "most_folders")))).alias("expression")
    )
    expressions = _digested(expanded, F.col("expression")).drop("expression")
    same = (expressions.short == keyed.short) & (expressions.digest == keyed.digest)
    fits = expressions.join(keyed, same).where(F.col("path").startswith(F.col("rule_path")))
    length = F.char_length("rule_host") + F.char_length("rule_path")
    winner = F.max(F.struct(length, F.char_length("rule_host"), "verdict", F.concat("rule_host", "rule_path").alias("rule")))
    judged = fits.groupBy(F.col("host").alias("at_host"), F.col("path").alias("at_path")).agg(winner.alias("winner"))
    at = (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path"))
    return rows.join(judged.hint("merge"), at, "left").select(
        "page", "host", "path", F.col("winner.rule").alias("rule"), F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    )
