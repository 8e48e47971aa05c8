"""Lasting changes in the travel time between two stops, such as roadworks that begin or end.

Travel times are first summed up by day, so what is searched of a section is
one row a day, however many buses pass.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import day_of
from pingworks.plans.journeys import passages

SECTION = ["from_stop_id", "to_stop_id"]


def find_changes(days, least=10, times_noise=16):
    """``(position, mean before, mean after)`` of each lasting change in ``days``, a list of ``(n, sum, sum of squares)``.

    A change is the split with the highest gain, the squared difference of both
    means weighted by their sizes, if that exceeds ``times_noise`` times the mean
    squared deviation from them.  Both sides are then searched alike.  Sums are
    whole numbers, so equal gains compare as equal and the earliest wins.
    """
    found, todo = [], [(0, len(days))]
    while todo:
        begin, end = todo.pop()
        n, total, squares = (sum(day[i] for day in days[begin:end]) for i in range(3))
        best, n1, s1 = None, 0, 0
        for at in range(begin + 1, end):
            n1, s1 = n1 + days[at - 1][0], s1 + days[at - 1][1]
            n2, s2 = n - n1, total - s1
            if n1 >= least and n2 >= least:
                gain = Fraction((n1 * s2 - n2 * s1) ** 2, n1 * n2 * n)
                if best is None or gain > best[0]:
                    best = (gain, at, n1, s1, n2, s2)
        if best is None:
            continue
        gain, at, n1, s1, n2, s2 = best
        noise = (squares - Fraction(s1 * s1, n1) - Fraction(s2 * s2, n2)) / n
        if gain > times_noise * noise:
            found.append((at, s1 / n1, s2 / n2))
            todo += [(begin, at), (at, end)]
    return sorted(found)


def travel_time_changes(pings: DataFrame, least=10, times_noise=16) -> DataFrame:
    """``from_stop_id, to_stop_id, change_day, before_s, after_s``: one row per lasting change of a section's travel time.

    ``change_day`` is the first day of the new travel time, and the means are
    those of the stretches on both sides of it in which it was found.  Sections
    with fewer than twice ``least`` passages can't have any.
    """
    by_day = passages(pings).groupBy(*SECTION, day_of("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("travel_s").alias("s"), F.sum(F.col("travel_s") * F.col("travel_s")).alias("q"))
    sections = by_day.groupBy(*SECTION).agg(
        F.sum("n").alias("_n"), F.array_sort(F.collect_list(F.struct("day", "n", "s", "q"))).alias("days"))

    def search(batches):
        for rows in batches:
            out = []
            for a, b, days in zip(rows["from_stop_id"], rows["to_stop_id"], rows["days"], strict=True):
                sums = [(int(d["n"]), int(d["s"]), int(d["q"])) for d in days]
                out += [(a, b, days[at]["day"], before, after) for at, before, after in find_changes(sums, least, times_noise)]
            yield type(rows)(out, columns=[*SECTION, "change_day", "before_s", "after_s"])

    return sections.where(F.col("_n") >= 2 * least).select(*SECTION, "days").mapInPandas(
        search, "from_stop_id long, to_stop_id long, change_day date, before_s double, after_s double")
