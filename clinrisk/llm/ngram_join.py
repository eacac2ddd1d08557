"""Similarity join of documents on word n-grams, by a size-aware split.

Two documents link when the Jaccard similarity of their n-gram sets reaches the
threshold.  Equal sets are merged first; the join then works on distinct sets:

* **Small sets** list every subset of the size that two linked sets must share.
  Sets with a common subset are linked, so no pair is compared at all.
* **Large sets** would have far too many subsets.  Their n-grams go to inverted
  lists, and scanning the lists counts how many n-grams two sets share.

The boundary between the two is the size up to which listing subsets costs less
than scanning lists, given the mean length of the lists in this corpus.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.arrow_words import text_slices
from clinrisk.llm.components import components
from clinrisk.llm.storage import Steps, with_ids
from clinrisk.llm.wordstream import NOT_SPACE, sequence_hashes, utf8, words

#: The least hashes of a set that stand for it when looking for sets without partner.
SKETCH = 32
#: Of these, two linked sets share at least so many: at a similarity of 0.8 fewer
#: would turn up about twice in 10**12 pairs.
SKETCH_SHARED = 8
#: Sets compared in one task at a time; larger families are cut into such blocks.
BLOCK = 2500
#: Members of a larger family that all others of it are held against first.
REPRESENTATIVES = 16


def _shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.  A text of fewer
    words has one, its whole word sequence; without words the set is empty."""
    stream, bounds = utf8(column)
    found = words(stream, bounds, NOT_SPACE)
    for i in range(len(bounds) - 1):
        own = found.hashes[found.first[i] : found.first[i + 1]]
        yield np.unique(sequence_hashes(own, min(n, len(own)))) if len(own) else own


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows (id, text) with a bounded amount of text at a time."""
    for batch in batches:
        yield from text_slices(batch, 1)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) for x in arrays)]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _described(n: int):
    """(id, n_shingles, digest) of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, digests = [], []
            for own in _shingle_sets(batch.column(1), n):
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())],
                                             ["id", "n_shingles", "digest"])
    return run


def _sketches(n: int):
    """(id, n_shingles, sketch): the least hashes of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, least = [], []
            for own in _shingle_sets(batch.column(1), n):
                sizes.append(len(own))
                least.append(own[:SKETCH].copy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), _lists(least)], ["id", "n_shingles", "sketch"])
    return run


def _full_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = list(_shingle_sets(batch.column(1), n))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets)], ["id", "tokens"])
    return run


def shared_needed(a: int, b: int, threshold: Fraction) -> int:
    """The least overlap with which sets of ``a`` and ``b`` elements link."""
    return math.ceil(threshold * (a + b) / (1 + threshold))


def partner_sizes(size: int, threshold: Fraction) -> range:
    """The sizes of sets that can link with a set of ``size`` elements."""
    return range(math.ceil(threshold * size), math.floor(size / threshold) + 1)


def subset_count(size: int, threshold: Fraction) -> int:
    """How many subsets a set lists for all sizes of partner."""
    return sum(math.comb(size, shared_needed(size, s, threshold)) for s in partner_sizes(size, threshold))


def size_boundary(mean_list: float, threshold: Fraction) -> int:
    """The largest size whose subsets cost less than posting its elements and
    scanning their lists."""
    size = 1
    while size < int(SKETCH * threshold) and subset_count(size + 1, threshold) <= (size + 1) * (1 + mean_list):
        size += 1
    return size


def _subset_keys(boundary: int, threshold: Fraction):
    """(key, id, lower): a hash of each subset with the two sizes that it serves."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for id_, tokens in zip(frame["id"], frame["sketch"], strict=True):
                size = len(tokens)
                for other in partner_sizes(size, threshold):
                    low, high = min(size, other), max(size, other)
                    if low > boundary:
                        continue
                    for subset in itertools.combinations(tokens, shared_needed(size, other, threshold)):
                        key = xxhash.xxh3_64_intdigest(np.array((low, high, *subset), np.int64).tobytes())
                        out.append((key - (1 << 63), id_, size == low))
            yield pd.DataFrame(out, columns=["key", "id", "lower"])
    return run


def _small_links(sets: DataFrame, boundary: int, threshold: Fraction) -> DataFrame:
    """Links of pairs whose smaller set is within the boundary.

    All sets under a key hold its subset.  The least set of the key's lower size
    links with each of them, which keeps the component with one edge per set.
    """
    few = sets.where(F.size("sketch") == F.col("n_shingles")).where(
        F.col("n_shingles") <= math.floor(boundary / threshold))
    keys = few.select("id", "sketch").mapInPandas(_subset_keys(boundary, threshold), "key long, id long, lower boolean")
    heads = keys.groupBy("key").agg(F.min(F.when(F.col("lower"), F.col("id"))).alias("head"), F.count("*").alias("n"))
    return keys.join(heads.where("n > 1 and head is not null"), "key").where("id <> head").select(
        F.col("id").alias("a"), F.col("head").alias("b")).distinct()


def _families(sets: DataFrame, threshold: Fraction, steps: Steps) -> DataFrame:
    """Group large sets so that linked ones share a family: (node, root).

    Linked sets have a common element among the rarest ``size - needed + 1`` of
    each, in one order for all.  Ordering by frequency makes that prefix hold a
    set's own elements first, so a set with more of these than it may differ in
    drops out, and a passage that very many documents share sets up no list.
    """
    postings = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    share = postings.join(common, "token").groupBy("id").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
    needed = F.ceil(F.col("n") * threshold.numerator / threshold.denominator)
    own = F.col("n") - F.size("shared")
    spare = (F.col("n") - needed + 1 - own).cast("int")
    prefix = steps.keep(share.where(spare > 0).select("id", F.explode(F.slice("shared", 1, spare)).alias("s"))
                  .select("id", F.col("s.token").alias("token")))
    heads = prefix.groupBy("token").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    return components(prefix.join(heads, "token").select(F.col("id").alias("a"), F.col("head").alias("b")))


def _overlaps(tokens: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, from scanning the inverted lists.

    The lists of a few thousand elements at a time form the columns of a 0/1
    matrix; its product with itself adds up their members pair by pair.
    """
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    lists = np.cumsum(count > 1) - 1
    use = count[column] > 1
    owner, column = owner[use], lists[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(tokens), len(tokens)), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(tokens), min(width, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect each component of an adjacency matrix."""
    left = np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start], frontier = False, [start]
        while frontier:
            at = frontier.pop()
            reached = np.flatnonzero(linked[at] & left)
            left[reached] = False
            frontier += reached.tolist()
            yield from ((at, int(x)) for x in reached)


def _family_links(threshold: Fraction):
    """Links within one group of families; across two blocks only between them."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, family in frame.groupby("root", sort=False):
            if len(family) < 2:
                continue
            tokens, ids = family["tokens"].tolist(), family["id"].to_numpy()
            sizes = np.array([len(t) for t in tokens], np.float64)
            shared = _overlaps(tokens).astype(np.float64)
            linked = threshold.denominator * shared >= threshold.numerator * (sizes[:, None] + sizes - shared)
            if (family["first"] != family["second"]).any():
                side = (family["block"] == family["first"]).to_numpy()
                linked &= side[:, None] != side
            out += [(ids[a], ids[b]) for a, b in _forest(linked)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    return run


def _links_to_representatives(sets: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Links of the ``members`` (id, root) of large families with a few of their own."""
    chosen = members.groupBy("root").agg(F.array_distinct(F.array(*(
        F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(REPRESENTATIVES)))).alias("ids"))
    heads = chosen.select("root", F.explode("ids").alias("id")).join(sets, "id").select(
        "root", F.col("id").alias("head"), F.col("tokens").alias("theirs"))
    met = sets.join(members, "id").join(heads, "root").where("id <> head").select(
        "id", "head", F.size("tokens").alias("n"), F.size("theirs").alias("m"), F.size(F.array_intersect("tokens", "theirs")).alias("shared"))
    return met.where(threshold.denominator * F.col("shared") >= threshold.numerator * (F.col("n") + F.col("m") - F.col("shared"))).select(
        F.col("id").alias("a"), F.col("head").alias("b"))


def _large_links(sets: DataFrame, threshold: Fraction, steps: Steps) -> DataFrame:
    """Links between large sets, compared family by family in bounded blocks.

    Small families share a task.  In a family larger than a block most sets are
    near copies that a few representatives link; only the sets outside the largest
    group so linked still meet all others, each two blocks in a task of their own.
    """
    families = steps.keep(_families(sets, threshold, steps).select(F.col("node").alias("id"), "root"))
    sizes = families.groupBy("root").agg(F.count("*").alias("size"))
    placed = families.join(sizes, "root")
    together = max(1, math.ceil(2 * families.count() / BLOCK))
    small = placed.where(F.col("size") <= BLOCK).select(
        "id", "root", F.lit(0).alias("block"), F.array(F.lit(0)).alias("others"), F.pmod(F.xxhash64("root"), F.lit(together)).alias("bin"))

    large = steps.keep(placed.where(F.col("size") > BLOCK).select("id", "root"))
    if not large.take(1):
        return _compared(sets, small, threshold)
    star = steps.keep(_links_to_representatives(sets, large, threshold))
    groups = steps.keep(large.join(components(star).withColumnRenamed("root", "group"), F.col("id") == F.col("node"), "left").select("id", "root", "group"))
    counts = groups.groupBy("root", "group").agg(F.count("*").alias("n"))
    main = counts.where("group is not null").groupBy("root").agg(F.max_by("group", F.struct("n", "group")).alias("main"))
    marked = groups.join(main, "root", "left").select("id", "root", F.coalesce(F.col("group") == F.col("main"), F.lit(False)).alias("linked"))
    shares = marked.groupBy("root").agg(*(F.ceil(F.count_if(side) / BLOCK).cast("int").alias(name)
                                          for name, side in (("open", ~F.col("linked")), ("done", F.col("linked")))))
    # Blocks of open sets come first and meet every block; those of linked sets meet only them.
    dealt = marked.join(shares, "root").where("open > 0").select(
        "id", "root", F.when(F.col("linked"), F.col("open") + F.pmod(F.xxhash64("id"), "done")).otherwise(F.pmod(F.xxhash64("id"), "open")).cast("int").alias("block"),
        F.sequence(F.lit(0), F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("done")) - 1).alias("others"), (-1 - F.col("root")).alias("bin"))
    return star.union(_compared(sets, small.union(dealt), threshold))


def _compared(sets: DataFrame, dealt: DataFrame, threshold: Fraction) -> DataFrame:
    """Links between the sets of each two blocks that ``dealt`` brings together."""
    pairs = F.transform("others", lambda k: F.struct(F.least(k, "block").alias("first"), F.greatest(k, "block").alias("second")))
    rows = sets.join(dealt, "id").select("id", "tokens", "root", "block", "bin", F.inline(pairs))
    return rows.groupBy("bin", "first", "second").applyInPandas(_family_links(threshold), "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 5, threshold: float = 0.8, exact: bool = False) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id.

    Words are what ASCII white space separates, with A-Z in lower case; a
    document's set holds its distinct ``n``-word shingles, or its whole word
    sequence if it has fewer words.  component_id is the least id that links
    lead to, the document's own included.  A null, empty or blank text has no
    shingle and stands alone; equal texts link, repeated rows come back as often
    as they came in, and other columns are ignored.  ``threshold`` is 0.8 or more.

    Larger sets without a partner are told by a few of their shingles, which misses
    a link with a chance of about 2 in 10**12 (see ``SKETCH_SHARED``).  With ``exact``
    all sets are compared by all their shingles, at a higher cost.
    """
    share = Fraction(str(threshold))
    if share < Fraction(4, 5):
        raise ValueError("the threshold must be 0.8 or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    steps = Steps(docs.sparkSession)
    rows = steps.keep(texts.mapInArrow(_described(n), "id long, n_shingles long, digest binary"))
    classes = steps.keep(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id")))
    sets = steps.keep(with_ids(texts, classes.select("id"), "id").mapInArrow(
        _sketches(n), "id long, n_shingles long, sketch array<long>").dropDuplicates(["id"]))

    tokens = sets.select("id", F.explode("sketch").alias("token"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("df"), F.min("id").alias("id"))
    single = lists.where("df = 1").groupBy("id").agg(F.count("*").alias("single"))
    postings, distinct = tokens.agg(F.count("*"), F.approx_count_distinct("token")).first()
    boundary = size_boundary(postings / max(1, distinct), share)

    # Sketches of sets up to this size, and of all their partners, are complete.
    whole = F.col("n_shingles") <= math.floor(SKETCH * share)
    needed = F.ceil(F.col("n_shingles") * share.numerator / share.denominator)
    alone = F.when(whole, F.col("n_shingles") - F.col("single") < needed).otherwise(F.lit(not exact) & (F.col("single") > SKETCH - SKETCH_SHARED))
    partnered = steps.keep(sets.join(single, "id", "left").where(~F.coalesce(alone, F.lit(False))).drop("single"))
    steps.drop(sets)
    large = partnered.where(F.col("n_shingles") > boundary).select("id")
    full = steps.keep(with_ids(texts, large, "id").dropDuplicates(["id"]).mapInArrow(_full_sets(n), "id long, tokens array<long>"))
    links = steps.keep(_small_links(partnered, boundary, share).union(_large_links(full, share, steps)))
    steps.drop(full, partnered)
    roots = components(links)

    classes = classes.join(roots, classes["id"] == roots["node"], "left").select(
        "digest", F.coalesce("root", "id").alias("component_id"))
    return rows.join(classes, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
