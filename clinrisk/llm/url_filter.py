"""URL rules by a cascade of Bloom filters.

The first filter holds the listed keys.  Keys of the corpus that pass it without
being listed go into the second, listed keys that pass the second go into the
third, and so on until a level has no false positive left.  For every key that
occurs in the corpus, the first level that it fails then tells exactly whether it
is listed, so judging a page needs no join.  With n listed keys among u, the
levels take about n * (1.44 * log2(u / n) + 5) bits together, which is what is
sent to the executors; they grow with the list and hardly with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.storage import kept

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as 64-bit words, and the salts of its hashes."""

    words: tuple[int, ...]
    salts: range

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded into one literal
        found = F.lit(True)
        for salt in self.salts:
            at = _position(key, F.lit(salt), 64 * len(self.words))
            found &= F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
        return found


def _position(key: Column, salt: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, salt), F.lit(bits))


def _level(keys: DataFrame, count: int, false_positives: float, salt: int) -> Level:
    """A filter over ``count`` keys that lets other keys pass at the given rate."""
    probes = max(1, round(-math.log2(false_positives)))
    words = math.ceil(max(1.0, count * -math.log(false_positives) / math.log(2) ** 2) / 64)
    salts = range(salt, salt + probes)
    at = keys.select(F.explode(F.sequence(F.lit(salts[0]), F.lit(salts[-1]))).alias("salt"), "key").select(
        _position(F.col("key"), F.col("salt"), 64 * words).alias("at"))
    bits = at.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(64)).cast("int"))).alias("bits"))
    filled = dict(map(tuple, bits.collect()))
    return Level(tuple(filled.get(i, 0) for i in range(words)), salts)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the listed keys from all others of ``universe`` (both: key).

    The universe is read twice, to count it and to find what passes the first
    level; only those few keys are shuffled.
    """
    ours = kept(listed.select("key").where("key is not null").distinct())
    count = ours.count()
    if not count:
        return []
    total = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [_level(ours, count, min(0.5, count / max(1, total)), 0)]
    theirs = kept(universe.where(levels[0].holds(F.col("key"))).select("key").distinct().join(ours, "key", "left_anti"))
    while count := theirs.count():  # keys on the wrong side of the last level
        levels.append(_level(theirs, count, 0.5, levels[-1].salts.stop))
        ours, theirs = theirs, kept(ours.where(levels[-1].holds(F.col("key"))))
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed, from the first level that it fails."""
    answer = F.lit(False)
    for level in reversed(levels):
        answer = level.holds(key) & ~answer
    return answer


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit: the host and its parent domains, each with the
    path's beginnings of the lengths that rules have."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, host, path, rule, verdict.

    ``rules`` has rule (a host and the beginning of a path, such as ``net/``) and
    verdict (``allow`` or ``block``).  A rule fits its host and all subdomains; the
    longest that fits decides, of equally long ones that with the longer host.  A
    page without rule is allowed, since nothing lists it, and so is a null url or
    one without ``://``, whose host and path are empty.  A rule listed with both
    verdicts blocks.  Pages keep their number of rows; other columns are ignored.
    """
    rules = rules.where("rule is not null").select(F.col("rule").alias("key"), "verdict")
    path_length = F.length("key") - F.instr("key", "/") + 1
    lengths = sorted(r[0] for r in rules.select(path_length).distinct().collect())  # at most the length of a url
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    keys = _keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    listed = build_cascade(rules, parts.select(F.explode(keys).alias("key")))
    blocking = build_cascade(rules.where("verdict = 'block'"), rules)
    fitting = F.transform(F.filter(keys, lambda k: is_listed(k, listed)), lambda k: F.struct(
        F.length(k).alias("length"), F.instr(k, "/").alias("host_length"), k.alias("rule")))
    judged = parts.withColumn("rule", F.array_max(fitting)["rule"])
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & is_listed(F.col("rule"), blocking), "block").otherwise("allow"))
