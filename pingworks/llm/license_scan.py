"""Licence phrases and licences in texts, by a positional index of rare licence words.

Each licence has several templates: ways to name or grant it, which must stand
word by word, and sentences of its notice, of which four words in five must
stand at their places relative to each other, next to a key phrase that may not
be missing.  Word counts over the whole corpus tell which words are rare.  The
index lists each template under so many of its rarest words that any text it
stands in holds one of them at its place, so none is missed.  Where a text has
such a word, the templates listed there are laid over it at that place.  All of
it is column expressions: no text leaves the JVM and only word counts are shuffled.
"""

from functools import reduce
from itertools import chain
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# How a text puts itself under a licence by name.
GRANTS = ("{} license", "{} licence", "{} licensed", "license {}", "licence {}", "license identifier {}",
          "licensed under {}", "licensed under the {}", "licenced under {}", "licenced under the {}")

# Names that mean a licence only in a grant ("mit" is also a German word).
NAMES = {
    "mit": ["mit", "expat"],
    "apache": ["apache", "apache 2", "apache 2 0", "apache software"],
    "bsd": ["bsd", "bsd style"],
    "mpl": ["mpl", "mozilla"],
}

# Templates that count only where the text also has a name in capitals: "License mit" is German for "license with".
CAPITALS = {"license mit": "MIT"}

# Words that name a licence wherever they stand, and passages of its notice.
PASSAGES = {
    "mit": ["any person obtaining a copy", "sublicense and or sell copies of the software",
            "the above copyright notice and this permission notice shall be included in"],
    "apache": ["you may not use this file except in compliance with the license", "apache org licenses"],
    "bsd": ["redistribution and use in source and binary forms", "with or without modification are permitted",
            "redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice",
            "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"],
    "mpl": ["mozilla public license", "mozilla public licence", "mpl 1 1", "mpl 2 0", "mozilla org mpl"],
    "gpl": ["gpl", "gplv2", "gplv3", "general public licence"],
    "lgpl": ["lesser general public license", "lesser general public licence", "library general public license",
             "library general public licence", "lgpl", "lgplv2", "lgplv3"],
    "agpl": ["affero general public license", "affero general public licence", "agpl", "agplv3"],
    "cc-by": ["creative commons attribution", "creativecommons org licenses by"],
    "cc-by-sa": ["attribution sharealike", "attribution share alike", "cc by sa", "creativecommons org licenses by sa"],
    "cc0": ["cc0", "creative commons zero", "universal public domain dedication", "creativecommons org publicdomain zero"],
    "unlicense": ["free and unencumbered", "unencumbered software", "the unlicense", "license unlicense",
                  "license identifier unlicense", "unlicense org"],
}

LICENCES = {label: [*passages, *(grant.format(name) for name in NAMES.get(label, []) for grant in GRANTS)]
            for label, passages in PASSAGES.items()}

# Sentences of the licences' notices, each with the key phrase that it must hold.
NOTICES = {
    "mit": {
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction": "free of charge",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software": "permission notice",
    },
    "apache": {
        "you may not use this file except in compliance with the license you may obtain a copy of the license at": "in compliance with",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
        "on an as is basis without warranties or conditions of any kind either express or implied": "as is basis",
    },
    "bsd": {
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met": "binary forms",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution": "binary form",
    },
    "mpl": {"this source code form is subject to the terms of the mozilla public license": "mozilla public"},
    "gpl": {
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation": "gnu general public",
    },
    "lgpl": {
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
        "the free software foundation": "gnu lesser general public",
    },
    "agpl": {
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by "
        "the free software foundation": "gnu affero general public",
    },
    "unlicense": {
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as "
        "a compiled binary for any purpose commercial or non commercial and by any means": "for any purpose",
    },
}
SHARE = 0.8  # of a notice's words that must stand in place


class Template(NamedTuple):
    """Words that tell a licence where at least ``need`` of them stand in place and the text has ``key`` and ``capitals``."""

    label: str
    words: list[str]
    need: int
    key: str = ""
    capitals: str = ""


TEMPLATES = [
    *(Template(label, t.split(), len(t.split()), capitals=CAPITALS.get(t, "")) for label, ts in LICENCES.items() for t in ts),
    *(Template(label, t.split(), ceil(SHARE * len(t.split())), f" {key} ") for label, ts in NOTICES.items() for t, key in ts.items()),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text_col):
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _held(vocabulary):
    """Those of ``vocabulary`` that stand in a text."""
    return F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")


def word_counts(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """In how many texts each template word stands, over the whole corpus."""
    vocabulary = sorted({w for t in [*map(str.split, PHRASES), *(t.words for t in TEMPLATES)] for w in t})
    words = docs.select(_words(text_col).alias("words"))
    counted = words.select(F.explode(_held(vocabulary)).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted}


def _rarest(template: str, counts: dict[str, int]) -> str:
    return min(template.split(), key=lambda w: (counts[w], w))


def _starts(phrase: str, counts: dict[str, int]):
    """Places of the first words of ``phrase``."""
    words, rarest = phrase.split(), _rarest(phrase, counts)
    anchor = words.index(rarest)

    def fits(place):
        return reduce(lambda a, b: a & b, [
            F.get("words", place) == rarest,
            *(F.coalesce(F.get("words", place + (i - anchor)) == w, F.lit(False)) for i, w in enumerate(words) if i != anchor)])

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), fits)
    found = F.transform(places, lambda place: (place - anchor).cast("long"))
    # Most texts lack the rarest word and end here.
    return F.when(F.array_contains("held", rarest), found).otherwise(F.array().cast("array<long>"))


def postings(counts: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """``(template, position)`` under the rarest words of each template: as many as may be missing from it, and one more."""
    index = {}
    for number, template in enumerate(TEMPLATES):
        by_rarity = sorted(range(len(template.words)), key=lambda i: (counts[template.words[i]], template.words[i], i))
        for position in by_rarity[:len(template.words) - template.need + 1]:
            index.setdefault(template.words[position], []).append((number, position))
    return index


def _licences(index):
    """The labels of all templates that stand in a text, found from its words in ``indexed``."""
    listed = F.create_map(*chain(*(
        (F.lit(word), F.array(*(F.struct(F.lit(t).alias("template"), F.lit(p).alias("position")) for t, p in places)))
        for word, places in sorted(index.items()))))
    templates = F.array(*(F.struct(
        F.lit(t.label).alias("label"), F.array(*map(F.lit, t.words)).alias("words"), F.lit(t.need).alias("need"),
        F.lit(t.key).alias("key"), F.lit(t.capitals).alias("capitals")) for t in TEMPLATES))

    def stands(posting, place):
        template = F.get(templates, posting["template"])
        in_place = F.filter(template["words"], lambda word, i: F.get("words", place - posting["position"] + i) == word)
        return ((F.size(in_place) >= template["need"]) & F.contains("line", template["key"])
                & F.contains("text", template["capitals"]))

    def found_at(place):
        hits = F.filter(F.element_at(listed, F.get("words", place)), lambda posting: stands(posting, place))
        return F.transform(hits, lambda posting: F.get(templates, posting["template"])["label"])

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda place: F.array_contains("indexed", F.get("words", place)))
    # Most texts hold none of the words and end here.
    return F.when(F.size("indexed") > 0, F.array_distinct(F.flatten(F.transform(places, found_at)))).otherwise(
        F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every row, repeated rows each.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of places
    of the counted phrases, smallest and largest of them); ``base_labels`` (of
    these phrases) and ``labels`` (with licences), distinct, sorted and joined
    by commas; ``score``, nearer 1 the more findings.  Words are runs of ASCII
    letters and digits and all characters beyond ASCII, with A to Z
    lower-cased.  A NULL text counts as empty and has no findings.
    """
    counts = word_counts(docs, text_col)
    index = postings(counts)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), _words(text_col).alias("words")
    ).select("id", "text", "words", _held(sorted({_rarest(p, counts) for p in PHRASES})).alias("held"),
             _held(sorted(index)).alias("indexed"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("line"))
    found = texts.select(
        "id", F.size("words").cast("long").alias("n_words"),
        *(_starts(p, counts).alias(f"base {label}") for p, label in PHRASES.items()), _licences(index).alias("licences"))
    base = F.array_compact(F.array(*(F.when(F.size(f"base {label}") > 0, F.lit(label)) for label in PHRASES.values())))
    places = F.concat(*(F.col(f"base {label}") for label in PHRASES.values()))
    return found.select(
        "id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "licences")), ",").alias("labels"),
        (1 - F.pow(F.lit(0.5), (F.size(places) + F.size("licences")).cast("double"))).alias("score"))
