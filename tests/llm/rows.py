"""Small made-up tables for the corpus tests."""

import random

VOCABULARY = [a + b for a in "ba ce di fo gu ha ki lo mu ne".split() for b in "rin tal ven sor mik".split()]


def sentence(rng: random.Random, words: int) -> str:
    """Invented prose of so many words."""
    return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(words))


# Texts that are missing, empty, blank, odd in their white space or not ASCII (made up for the tests).
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b \n c\t\td ", " x   y z", "naïve café — “quotes” 東京 🚌🚌",
             "x" * 3000, "tab\tand\x0bvertical\x0cfeed\r\n", "<|endoftext|> it's we'll 12345 ...", "A\x00B", "end \n", " \ny", "  two"]


def documents(spark, texts, extra=True):
    """A documents table; ``extra`` adds columns whose names clash with those that operators use themselves."""
    rows = [(i, t) + ((0, "k", -1, b"z", 5.0) if extra else ()) for i, t in enumerate(texts)]
    schema = "doc_id long, text string" + (", id int, digest string, copies int, ids binary, score double" if extra else "")
    return spark.createDataFrame(rows, schema)


def brute_components(nodes, linked):
    """Smallest reachable node for each node; ``linked(a, b)`` tells direct links."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[a] > label[b] and linked(a, b):
                    label[a], changed = label[b], True
    return label
