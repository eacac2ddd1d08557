"""Pair cases with the controls of the nearest score, each used once.

Pairs are taken by ascending distance, as long as it is within a limit.  Scores come
from a model over category levels, so subjects outnumber the distinct scores by far:
the pairing is decided between scores, by their numbers of cases and controls, and
then dealt out to the subjects in the order of their ids.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.operators.ordering import ranked

#: Scores are compared in units of a billionth.
UNITS = 10**9


def pair_scores(scores: list[tuple[int, int, int]], limit: float) -> list[tuple[int, int, int, int, int]]:
    """Pair off (score, cases, controls), distinct and ascending.

    Returns (case score, first case, control score, first control, count): so many
    cases of the one score, from the given place on, with so many controls of the
    other.  Only neighbours on the line can be the nearest pair of a case and a
    control, so a heap of neighbours yields the pairs in order; of equal distances
    the lower scores go first.
    """
    pairs, line = [], []  # line: [score, is_case, left over, used]
    for score, cases, controls in scores:
        both = min(cases, controls)
        if both:
            pairs.append((score, 0, score, 0, both))
        if cases != controls:
            line.append([score, cases > controls, abs(cases - controls), both])
    left, right = list(range(-1, len(line) - 1)), list(range(1, len(line) + 1))
    heap: list[tuple[int, int, int]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(line) and line[a][1] != line[b][1] and line[b][0] - line[a][0] <= limit:
            heapq.heappush(heap, (line[b][0] - line[a][0], a, b))

    for a in range(len(line) - 1):
        offer(a, a + 1)
    while heap:
        _, a, b = heapq.heappop(heap)
        count = min(line[a][2], line[b][2])
        if not count:
            continue  # one of the two has been paired off since
        case, control = (a, b) if line[a][1] else (b, a)
        pairs.append((line[case][0], line[case][3], line[control][0], line[control][3], count))
        for at in (a, b):
            line[at][2] -= count
            line[at][3] += count
            if not line[at][2]:
                before, after = left[at], right[at]
                if before >= 0:
                    right[before] = after
                if after < len(line):
                    left[after] = before
                offer(before, after)
    return pairs


def nearest_matches(subjects: DataFrame, limit: float, key: str, label: str, score: str = "score") -> DataFrame:
    """(``key``, match_id) of all matched subjects, cases (label 1) and controls.

    No unmatched case and unmatched control are left within ``limit`` of each other.
    Keys are unique and scores not null.
    """
    spark = subjects.sparkSession
    place = F.round(F.col(score) * UNITS).cast("long")
    rows = ranked(subjects.select(F.col(key).alias("id"), (F.col(label) == 1).alias("is_case"), place.alias("at")), "at", "is_case", "id")
    groups = rows.groupBy("at", "is_case").agg(F.min("rank").alias("start"), F.count("*").alias("n"))
    counts = groups.groupBy("at").agg(*(F.sum(F.when(F.col("is_case") == side, F.col("n")).otherwise(0)).alias(name)
                                        for side, name in ((True, "cases"), (False, "controls")))).orderBy("at")
    found = pair_scores([tuple(r) for r in counts.collect()], limit * UNITS)  # one row per distinct score
    pairs = spark.createDataFrame([(k, *p) for k, p in enumerate(found)], "pair long, case_at long, case_from long, control_at long, control_from long, count long")
    ends = pairs.select("pair", "count", F.inline(F.array(
        F.struct(F.lit(True).alias("is_case"), F.col("case_at").alias("at"), F.col("case_from").alias("from")),
        F.struct(F.lit(False).alias("is_case"), F.col("control_at").alias("at"), F.col("control_from").alias("from")))))
    # Matched members get their places written out: one row per match, not per possible pair.
    dealt = ends.join(groups, ["at", "is_case"]).select("pair", "is_case", F.posexplode(
        F.sequence(F.col("start") + F.col("from"), F.col("start") + F.col("from") + F.col("count") - 1)).alias("turn", "rank"))
    matched = rows.select("rank", "id").join(dealt, "rank")
    other = matched.select("pair", "turn", (~F.col("is_case")).alias("is_case"), F.col("id").alias("match_id"))
    return matched.join(other, ["pair", "turn", "is_case"]).select(F.col("id").alias(key), "match_id")
