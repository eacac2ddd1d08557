"""Find secrets in texts: known forms, and strings that look random.

Known forms are patterns.  For the rest, a window slides over each long unbroken
string and keeps the Shannon entropy of its characters: every step changes two
counts and the sum of ``count * log2(count)`` with them.  Each character class has
its own threshold, and an allow-list passes over words, numbers and the like.
Everything is built-in column functions, so rows never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGNED = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, and the group that must have a least length.  ``hex`` and
#: ``access`` take whole runs, so the least length is part of the pattern.
KNOWN_FORMS = (("assign", _ASSIGNED, (2, 12)), ("access", r"AKIA[A-Z0-9]{14,}", None), ("hex", r"[0-9a-f]{16,}", None))

WINDOW = 20
#: Kind, characters, and the entropy in bits from which a window counts as random.
CHARACTER_CLASSES = (("random_hex", r"0-9A-Fa-f", 3.2), ("random_text", r"A-Za-z0-9+/_=-", 3.9))
#: Strings that are no secrets however mixed they look: words and slugs, numbers
#: with their separators, and identifiers in the 8-4-4-4-12 form.
ALLOWED = (r"^[-+/_=A-Za-z]+$", r"^[-+/_=0-9]+$",
           r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")
#: The window slides over pieces of this size, because reaching a character takes
#: longer the further in it stands.  Pieces overlap, so each window lies whole in one.
PIECE = 512
_STEP = PIECE - WINDOW + 1
_PIECES = f"(?=(.{{{WINDOW},{PIECE}}})).{{1,{_STEP}}}"

_FOUND = "array<struct<start:int,end:int,value:string>>"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches handled together, for texts with very many.
BLOCK = 256


def _blocks(items: Column) -> Column:
    """A list cut into lists of ``BLOCK`` items."""
    count = F.ceil(F.size(items) / BLOCK).cast("int")
    return F.transform(F.slice(F.sequence(F.lit(0), count), 1, count), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def _with_states(blocks: Column, first: Column, advance) -> Column:
    """(items, at) for each block: what ``advance(at, item)`` has made of ``first`` in
    the blocks before it."""
    states = F.aggregate(blocks, F.array(first).cast("array<int>"), lambda done, items: F.array_append(
        done, F.aggregate(items, F.element_at(done, -1), advance)).cast("array<int>"))
    return F.zip_with(blocks, F.slice(states, 1, F.size(blocks)), lambda items, at: F.struct(items.alias("items"), at.alias("at")))


def _scanned(column: Column, found: str, advance, entry) -> Column:
    """``entry(at, item)`` of all items of the blocks, without those that are null.

    Adding to a list copies it, so results are gathered block by block.
    """
    def step(state: Column, x: Column) -> Column:
        made = entry(state["at"], x)
        return F.struct(advance(state["at"], x).alias("at"), F.when(made.isNull(), state["found"]).otherwise(
            F.array_append(state["found"], made)).cast(found).alias("found"))

    return F.flatten(F.transform(column, lambda block: F.aggregate(
        block["items"], F.struct(block["at"].alias("at"), F.array().cast(found).alias("found")), step, lambda s: s["found"])))


def _stretches(text: Column, pattern: str, values: Column) -> Column:
    """(gap, value) for each of the matches ``values`` of a pattern: the length of the
    text before it, from the last match on, which splitting at the pattern gives."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    return F.when(F.size(values) > 0, _blocks(F.zip_with(gaps, values, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value"))))).otherwise(F.array().cast("array<array<struct<gap:int,value:string>>>"))


def _end(at: Column, x: Column) -> Column:
    return at + x["gap"] + F.length(x["value"])


def _located(blocks: Column) -> Column:
    """Where matches lie, in code points from 0."""
    return _scanned(blocks, _FOUND, _end, lambda at, x: F.struct(
        (at + x["gap"]).alias("start"), _end(at, x).alias("end"), x["value"].alias("value")))


def _random_part(value: Column, threshold: float) -> Column:
    """(first, last) of the characters in windows whose entropy reaches the threshold."""
    weight = F.array(*(F.lit(k * math.log2(k) if k else 0.0) for k in range(WINDOW + 1)))
    most = (math.log2(WINDOW) - threshold) * WINDOW

    def change(body: Column, char: Column) -> Column:
        """What one more ``char`` adds to the sum, given the other characters."""
        count = F.length(body) - F.length(F.replace(body, char, F.lit("")))
        return F.get(weight, count + 1) - F.get(weight, count)

    def step(state: Column, i: Column) -> Column:
        body = F.substring(value, F.greatest(F.lit(1), i - WINDOW + 1), F.least(i - 1, F.lit(WINDOW - 1)))
        total = state["total"] + change(body, F.substring(value, i, F.lit(1))) - F.when(
            i > WINDOW, change(body, F.substring(value, i - WINDOW, F.lit(1)))).otherwise(0.0)
        hit = (i >= WINDOW) & (total <= most + 1e-9)
        return F.struct(total.alias("total"), F.when(hit & state["first"].isNull(), i - WINDOW).otherwise(state["first"]).alias("first"),
                        F.when(hit, i).otherwise(state["last"]).alias("last"))

    none = F.lit(None).cast("int")
    start = F.struct(F.lit(0.0).alias("total"), none.alias("first"), none.alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step)


def _span(kind: str, rank: int, start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def _known(kind: str, rank: int, found: Column, pattern: str, least: tuple[int, int] | None) -> Column:
    if least:
        group, length = least
        found = F.filter(found, lambda x: F.length(F.regexp_extract(x["value"], pattern, group)) >= length)
    return F.transform(found, lambda x: _span(kind, rank, x["start"], x["end"]))


def _random(kind: str, rank: int, found: Column, threshold: float) -> Column:
    def allowed(value: Column) -> Column:
        return F.lit(False) if not ALLOWED else F.rlike(value, F.lit("|".join(ALLOWED)))

    def part(piece: Column, i: Column) -> Column:
        return F.struct((i * _STEP).alias("at"), _random_part(piece, threshold).alias("part"))

    parts = F.transform(F.filter(found, lambda x: ~allowed(x["value"])), lambda x: F.struct(x["start"].alias("at"), F.filter(
        F.transform(F.regexp_extract_all(x["value"], F.lit(_PIECES), F.lit(1)), part), lambda p: p["part"]["first"].isNotNull()).alias("parts")))
    return F.transform(F.filter(parts, lambda x: F.size(x["parts"]) > 0), lambda x: _span(
        kind, rank, x["at"] + F.get(x["parts"], F.lit(0))["at"] + F.get(x["parts"], F.lit(0))["part"]["first"],
        x["at"] + F.element_at(x["parts"], -1)["at"] + F.element_at(x["parts"], -1)["part"]["last"]))


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with ``out_col``: an array of (start, rank, end, kind) in order.

    Positions count code points from 0, ``end`` is exclusive, and ``rank`` orders
    kinds that start together.  Matches of one kind don't overlap.  A random
    string that lies inside a known form is not listed again.  A null or empty
    text has an empty array.  All rows and columns stay, but a column already
    named ``out_col`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = [(kind, pattern) for kind, pattern, _ in KNOWN_FORMS] + [
        (kind, f"[{chars}]{{{WINDOW},}}") for kind, chars, _ in CHARACTER_CLASSES]
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != out_col)).alias("row")
    values = docs.select(row, F.col(text_col).alias("text")).select("row", "text", *(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in forms))
    kinds = [kind for kind, _ in forms]
    cut = values.select("row", *(_stretches(text, pattern, F.col(kind)).alias(kind) for kind, pattern in forms))
    placed = cut.select("row", *(_with_states(F.col(kind), F.lit(0), _end).alias(kind) for kind in kinds))
    found = placed.select("row", *(_located(F.col(kind)).alias(kind) for kind in kinds))
    known = [_known(kind, i, F.col(kind), pattern, least) for i, (kind, pattern, least) in enumerate(KNOWN_FORMS)]
    random = [_random(kind, len(KNOWN_FORMS) + i, F.col(kind), bits) for i, (kind, _, bits) in enumerate(CHARACTER_CLASSES)]
    spans = found.select("row", F.array_sort(F.concat(*known, *random)).cast(_SPANS).alias("spans"))

    # In order of their starts, a random span lies in a known one if one before it reaches as far.
    def reach(at: Column, x: Column) -> Column:
        return F.when(x["rank"] < len(KNOWN_FORMS), F.greatest(at, x["end"])).otherwise(at)

    swept = spans.select("row", _blocks(F.col("spans")).alias("spans")).select(
        "row", _with_states(F.col("spans"), F.lit(0), reach).alias("spans"))
    return swept.select("row.*", _scanned(F.col("spans"), _SPANS, reach, lambda at, x: F.when(
        (x["rank"] < len(KNOWN_FORMS)) | (x["end"] > at), x)).alias(out_col))


def listed_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """The text with each stretch of touching or overlapping spans replaced."""
    def furthest(at: Column, x: Column) -> Column:
        return F.greatest(at, x["end"])

    def with_text(block: Column) -> Column:
        # Reaching a character takes longer the further in it stands, so a block's part of the text is cut out first.
        size = F.greatest(F.element_at(block["items"], -1)["start"] - block["at"], F.lit(0))
        return F.struct(block["items"].alias("items"), block["at"].alias("at"), F.substring(text, block["at"] + 1, size).alias("own"))

    def clean(block: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            gap = F.substring(block["own"], state["at"] - block["at"] + 1, x["start"] - state["at"])
            fresh = (x["start"] > state["at"]) | (state["at"] == 0)
            return F.struct(furthest(state["at"], x).alias("at"), F.when(fresh, F.array_append(state["parts"], F.concat(gap, F.lit(marker)))).otherwise(
                state["parts"]).cast("array<string>").alias("parts"))

        start = F.struct(block["at"].alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(block["items"], start, step, lambda s: F.array_join(s["parts"], ""))

    last = F.aggregate(spans, F.lit(0), furthest)
    joined = F.concat(F.array_join(F.transform(F.transform(_with_states(_blocks(spans), F.lit(0), furthest), with_text), clean), ""), F.substring(text, last + 1, F.length(text)))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
