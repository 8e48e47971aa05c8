import random
import re
from itertools import chain

from pingworks.llm.license_scan import CAPITALS, LICENCES, NOTICES, PHRASES, scan_licenses
from tests.llm.rows import ODD_TEXTS, documents, sentence

EXAMPLES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero universal public domain dedication": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
    # Short grants, and notices with a word left out or changed.
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    '"license": "MIT"': "mit",
    "Permission is granted, without charge, to any person obtaining a copy": "mit",
    "License: Apache-2.0": "apache",
    "Redistribution and use in source or binary form, with or without modification, are permitted": "bsd",
    "BSD 3-Clause License": "bsd",
    "This file is under MPL 2.0": "mpl",
    "Free software under the GPLv3": "gpl",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY-SA 4.0": "cc-by-sa",
    "This is free and unencumbered code": "unlicense",
}


def test_licences_by_short_grants_and_reworded_notices(spark):
    texts = [*EXAMPLES, "Eine License mit Ausnahmen.", "Apache 2.0 serves the pages"]
    rows = {texts[r.id]: r for r in scan_licenses(documents(spark, texts)).collect()}
    for text, label in EXAMPLES.items():
        assert label in rows[text].labels.split(",") and rows[text].score > 0, text
    assert [rows[t].labels for t in texts[-2:]] == ["", ""]


def _reworded(rng, text, changes=1):
    """``text`` with some words replaced by made-up ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed"
    return " ".join(words)


def test_notices_with_a_changed_word_are_found_and_scattered_words_are_not(spark):
    rng = random.Random(3)
    whole = {label: list(sentences) for label, sentences in NOTICES.items()}
    # Each sentence begins with another word, made up for the test.
    changed = {label: " ".join(t.replace(key, "@").replace(t.split()[0], "changed", 1).replace("@", key) for t, key in NOTICES[label].items())
               for label in whole}
    scattered = {}
    for label, sentences in whole.items():
        words = sorted(set(" ".join(sentences).split()) - {"gnu", "mozilla"})
        rng.shuffle(words)
        scattered[label] = " filler ".join(words)
    rows = {r.id: r for r in scan_licenses(documents(spark, [*changed.values(), *scattered.values()])).collect()}
    for i, label in enumerate(changed):
        assert label in rows[i].labels.split(","), label
        assert rows[len(changed) + i].labels == "", label


def _in_place(words, template, need):
    return any(sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template)) >= need
               for start in range(-len(template), len(words)))


def test_same_phrases_as_brute_force(spark):
    rng = random.Random(7)
    sentences = [t for found in NOTICES.values() for t in found]
    parts = [*PHRASES, *chain(*LICENCES.values()), *EXAMPLES, *(_reworded(rng, t, n) for t in sentences for n in (0, 2, 4, 6)), "CC-BY 4.0", "All  Rights\nReserved.", "cc", "by", "general public", "é", "cc by cc by", "\x00"]
    texts = ODD_TEXTS + [" ".join(rng.choice([p, sentence(rng, 2)]) for p in rng.choices(parts, k=rng.randrange(12))) for _ in range(300)]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places)), texts[r.id]
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        joined = f" {' '.join(words)} "
        own = {label for label, templates in LICENCES.items() if any(f" {t} " in joined and CAPITALS.get(t, "") in (texts[r.id] or "") for t in templates)}
        own |= {label for label, found in NOTICES.items() for t, key in found.items()
                if f" {key} " in joined and _in_place(words, t.split(), 0.8 * len(t.split()))}
        assert r.labels == ",".join(sorted(own | {label for _, label in places}))
        assert r.score == 1 - 0.5 ** (len(places) + len(own))
    assert scan_licenses(documents(spark, [])).count() == 0
