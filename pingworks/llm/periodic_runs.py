"""Runs in texts: stretches of words that repeat with a fixed period, such as a line copied over and over.

Every run consists of copies of a Lyndon word (one smaller than all its own
suffixes), in the natural order of words or in the reverse one.  The first phase
of Baier's suffix sorter groups the places of a text by the longest Lyndon word
that starts there, so copies of a run's root follow each other within one group.
Comparing the words before the first and after the last copy gives the run.

A run holds no n-gram of words that stands only once in its text, so only the
stretches without such n-grams are grouped; ordinary prose has next to none.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.llm.words import mix, slices, window_hashes, words_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(group, length)``: places with the same longest Lyndon word have one group; ``length`` is that word's.

    ``ranks`` are whole numbers from 0 without gaps; 0 ends a text, no word
    crosses it, and the first rank must be one.  Groups are taken from the highest
    down.  Each member is appended to the nearest lower place on its left, whose
    group splits by how many members it got.
    """
    top = int(ranks.max(initial=0)) + 1
    order = np.argsort(ranks, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(ranks, minlength=top))[:-1])]
    group, length = ranks.tolist(), [1] * top
    left, right = list(range(-1, len(group))), list(range(1, len(group) + 2))
    below, above = list(range(-1, top - 1)), list(range(1, top + 1))
    above[-1] = 0
    now = top - 1
    while now > 0:
        grown, last, times = {}, 0, 0
        for place in members[now]:
            if group[place] != now:
                continue
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if before != last:
                if group[last]:
                    grown.setdefault((times, group[last]), []).append(last)
                last, times = before, 0
            times += 1
        if group[last]:
            grown.setdefault((times, group[last]), []).append(last)
        members[now] = ()
        for times, old in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            new, higher, places = len(length), above[old], grown[times, old]
            length.append(length[old] + times * length[now])
            members.append(places)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in places:
                group[place] = new
        now = below[now]
    group = np.array(group)
    return group, np.array(length)[group]


def _common(words, a, b, step, most):
    """How many words from ``a`` and from ``b`` on agree, going by ``step`` (1 or -1), up to ``most``."""
    done, size = 0, 16
    while done < most:
        size = min(size, most - done, *((len(words) - b - done,) if step > 0 else (a - done + 1,)))
        if size <= 0:
            break
        x, y = (words[i + done * step:][:size] if step > 0 else words[i - done - size + 1:i - done + 1][::-1] for i in (a, b))
        differs = np.flatnonzero(x != y)
        if len(differs):
            return done + int(differs[0])
        done, size = done + size, size * 4
    return done


def _runs_in(ranks, needed):
    """Distinct ``(start, length, period)`` of all runs as long as ``needed(period)``, in texts that 0 ends."""
    found = set()
    for order in (ranks, np.where(ranks > 0, ranks.max(initial=0) + 1 - ranks, 0)):
        group, length = lyndon_groups(order)
        at = np.arange(len(group))
        follows = (at >= length) & (group[at - length] == group) & (group > 0)
        goes_on = np.zeros(len(group), bool)
        goes_on[(at - length)[follows]] = True
        # First and last copies of a root in a row; sorted this way, they pair up.
        first, last = np.flatnonzero(goes_on & ~follows), np.flatnonzero(follows & ~goes_on)
        first, last = (x[np.lexsort((x, x % length[x], group[x]))] for x in (first, last))
        period = length[first]
        enough = last - first + 3 * period - 2 >= needed(period)
        for a, b, p in zip(first[enough].tolist(), last[enough].tolist(), period[enough].tolist(), strict=True):
            before = _common(ranks, a - 1, a - 1 + p, -1, p)
            whole = before + b + p - a + _common(ranks, b, b + p, 1, p)
            if whole >= needed(p):
                found.add((a - before, whole, p))
    return sorted(found)


def _suspects(hashes, text_of, size):
    """``(begin, end)`` of stretches whose n-grams of ``size`` words all stand elsewhere in their text too."""
    if len(hashes) < size:
        return np.zeros((0, 2), int)
    inside = text_of[:len(hashes) - size + 1] == text_of[size - 1:]
    keys = mix(window_hashes(hashes, size) + mix(text_of[:len(inside)].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(inside) + 2, bool)
    repeated[1 + order] = np.r_[same, False] | np.r_[False, same]
    repeated[1:-1] &= inside
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2)
    return edges + [0, size - 1]


def runs_of_texts(texts: pa.Array, shortest: int, exponent: int) -> list[list[tuple]]:
    """For each text, its runs by start and period."""
    def needed(period):
        return np.maximum(shortest, exponent * period)

    words = words_of(texts)
    text_of, out = words.text_of, [[] for _ in range(len(texts))]
    periods = np.arange(1, shortest + 1)
    spans = _suspects(words.hashes, text_of, int((needed(periods) - 2 * periods + 1).min()))
    spans = spans[spans[:, 1] - spans[:, 0] >= shortest]
    if not len(spans):
        return out
    # Stretches side by side, each with an end mark before it, and one at the very end.
    sizes = spans[:, 1] - spans[:, 0]
    marks = np.cumsum(sizes + 1) - sizes - 1
    at = np.repeat(spans[:, 0] - marks - 1, sizes + 1) + np.arange(sizes.sum() + len(spans))
    ranks = np.zeros(len(at) + 1, int)
    is_word = np.ones(len(at), bool)
    is_word[marks] = False
    ranks[:-1][is_word] = np.unique(words.hashes[at[is_word]], return_inverse=True)[1] + 1
    for start, length, period in _runs_in(ranks, needed):
        word = int(at[start])
        out[text_of[word]].append((word - int(words.begins[text_of[word]]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def _collapsed(text: str, runs: list[tuple]) -> str:
    """The words of ``text`` without any run's words after its first period, joined by one space."""
    words = text.encode().split()
    if runs:
        start, length, period = np.array(runs).T
        cover = np.zeros(len(words) + 1, int)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        words = [word for word, dropped in zip(words, np.cumsum(cover).tolist(), strict=False) if not dropped]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, shortest: int = 6, exponent: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, text`` for every row: its runs (``start, length, period``) and its words without their repeats.

    Words are runs of characters other than space and ASCII control white
    space, numbered from 0.  A run is a stretch of at least ``shortest`` words
    and at least ``exponent`` (3 or more) times its smallest period, which no
    neighbouring word extends.  Runs are sorted by start, then period.  ``text``
    keeps each run's first period only, unless another run drops it.  A NULL,
    empty or blank text has no runs and the text ''.  Rows are independent:
    identifiers may be NULL or repeated.
    """
    if exponent < 3:
        raise ValueError("exponent must be 3 or more")

    def find(batches):
        for batch in batches:
            for part in slices(batch, 1):
                runs = runs_of_texts(part.column(1), shortest, exponent)
                kept = [_collapsed(text, own) for text, own in zip(part.column(1).to_pylist(), runs, strict=True)]
                rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(RUN)), pa.array(kept, pa.string())],
                                                 ["id", "runs", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string")
