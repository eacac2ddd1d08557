"""Group spelling variants: words one edit apart, led by the much more frequent one.

Near words are found through an index of variable-length grams.  A gram is
extended while many words hold it, so the lists of the index stay short.  One edit
can touch only so many of a word's grams; of its rarest grams, one more than that
must therefore lead to every near word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.arrow_words import coded_words, text_slices
from clinrisk.llm.storage import Steps

#: Gram lengths.  A gram is at most half as long as the word, so that one edit
#: never touches all grams of a word.
SHORTEST, LONGEST = 2, 6
#: A gram that more words hold than this is extended; the dictionary of such grams
#: has at most ``DICTIONARY`` entries per gram length, whatever the number of words.
FREQUENT, DICTIONARY = 50, 50_000
#: The lists of a gram that more words hold are split.
CROWDED = 100
#: What stands between two runs of Latin letters, in texts without A-Z.
BETWEEN_LETTERS = "[^a-z\u00C0-\u00FF]+"


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """In how many places words hold each frequent gram."""
    places = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - SHORTEST + 1)).alias("at"))
    counts = None
    for size in range(SHORTEST, LONGEST + 1):
        grams = places.where(F.length("word") - F.col("at") + 1 >= size).select(F.col("word").substr(F.col("at"), F.lit(size)).alias("gram"))
        counts = grams if counts is None else counts.union(grams)
    places_held = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(FREQUENT, places_held // DICTIONARY)
    return dict(counts.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > least).collect())


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """The (start, end) of a word's grams.  Each is extended while it is frequent;
    one inside the gram before it is left out."""
    grams, reached = [], 0
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        if end > reached:
            grams.append((start, end))
            reached = end
    return grams


def affected(grams: list[tuple[int, int]], longest: int) -> int:
    """The most grams that one edit can change: those over its place, and those
    right after it that a new gram from before may swallow.

    Of all places that spare the grams before a given one, the last character of
    that gram is the worst.
    """
    return max(sum(start < edit or end < edit + longest for start, end in grams[k:]) for k, (_, edit) in enumerate(grams))


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """A word's rarest grams, one more than an edit can change, with all ties."""
    grams = variable_grams(word, frequent, longest)
    ranks = [(frequent.get(word[a:b], 0), word[a:b]) for a, b in grams]
    last = sorted(ranks)[affected(grams, longest)]
    return [gram for gram, rank in zip(grams, ranks) if rank <= last]


def index_keys(word: str, frequent: dict[str, int]) -> Iterator[tuple[int, str]]:
    """The lists that hold a word: (shorter, text), where ``shorter`` is the length
    of the shorter word of the pairs that the list serves.

    A gram that an edit leaves alone lies before or after it, and so does
    everything on that side of the gram; the text therefore holds all of it, and
    a mark for the side.  Of what is left on the other side, the edit spares one
    half; the list of a crowded gram is split by that half.
    """
    longest = rarest = None
    for shorter in (len(word), len(word) - 1):
        if shorter < 2 * SHORTEST:
            continue
        if longest != min(LONGEST, shorter // 2):
            longest = min(LONGEST, shorter // 2)
            rarest = rarest_grams(word, frequent, longest)
        for start, end in rarest:
            crowded = frequent.get(word[start:end], 0) > CROWDED
            half = (shorter - end) // 2 if crowded else 0
            if half > 0:
                yield shorter, f"{word[:end]}-{word[end:end + half]}-"
                yield shorter, f"{word[:end]}--{word[-half:]}"
            else:
                yield shorter, f"{word[:end]}-"
            half = (shorter - len(word) + start) // 2 if crowded else 0
            if half > 0:
                yield shorter, f"{word[:half]}--{word[start:]}"
                yield shorter, f"-{word[start - half:start]}-{word[start:]}"
            else:
                yield shorter, f"-{word[start:]}"


def _keys(frequent: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words, shortest = [], [], []
            for word in batch.column(0).to_pylist():
                for shorter, text in index_keys(word, frequent):
                    keys.append(xxhash.xxh3_64_intdigest(text, shorter) - (1 << 63))
                    words.append(word)
                    shortest.append(shorter == len(word))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.string()), pa.array(shortest, pa.bool_())],
                                             ["key", "word", "is_shorter"])
    return run


def near_words(words: DataFrame, steps: Steps) -> DataFrame:
    """Each two distinct ``word`` values that one inserted, deleted or replaced
    character separates: (a, b).  Words have four or more characters."""
    keys = steps.keep(words.select("word").mapInArrow(_keys(gram_dictionary(words)), "key long, word string, is_shorter boolean"))
    short = keys.where("is_shorter").select("key", F.col("word").alias("a"))
    other = keys.select("key", F.col("word").alias("b"), F.col("is_shorter").alias("as_long"))
    met = short.join(other, "key").where("(not as_long or a < b) and levenshtein(a, b, 1) = 1")
    pairs = steps.keep(met.select("a", "b").distinct())
    steps.drop(keys)
    return pairs


def _roots(forms: DataFrame, steps: Steps) -> DataFrame:
    """(word, root) for (word, form): the end of each chain of forms.

    Each round doubles the length of the chain behind a row.
    """
    state, moving = steps.keep(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))), True
    while moving:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.keep(state.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps.drop(state)
        state, moving = moved, bool(moved.where("moved").take(1))
    return state.select("word", "root")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    A word's form is its near word of largest n (ties: the first in code-point
    order) if that is at least ``times`` the word's own n, else null; root is the end
    of the chain of forms, the word itself if it has none.  Words are distinct, have
    four or more characters and a positive n; of no words there are no rows.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    steps = Steps(words.sparkSession)
    words = steps.keep(words.select("word", "n"))
    pairs = near_words(words, steps)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    near = both.join(words.select(F.col("word").alias("near"), (-F.col("n")).alias("less")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    leads = F.col("best.less") <= -times * F.col("n")
    known = steps.keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")))
    steps.drop(words, pairs)
    roots = _roots(known.where("form is not null"), steps)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 0):
            found = coded_words(part.column(0), BETWEEN_LETTERS)
            n = np.bincount(found.codes, minlength=len(found.words))
            yield pa.RecordBatch.from_arrays([found.words.cast(pa.string()), pa.array(n.astype(np.int64))], ["word", "n"])


def word_counts(docs: DataFrame, least_chars: int, least_count: int, text_col: str = "text") -> DataFrame:
    """(word, n) of all runs of Latin letters (A-Z in lower case, no other change)
    that are long and frequent enough.  Null and empty texts have no words, repeated
    rows count again, and other columns are ignored."""
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(_counted, "word string, n long")
    return counts.where(F.length("word") >= least_chars).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def corpus_variants(docs: DataFrame, least_chars: int = 7, least_count: int = 2, times: int = 10, text_col: str = "text") -> DataFrame:
    """:func:`group_variants` for the words of whole texts."""
    return group_variants(word_counts(docs, least_chars, least_count, text_col), times)
