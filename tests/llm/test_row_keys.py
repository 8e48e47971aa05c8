"""Missing and repeated identifiers: rows with them are judged by their texts and leave other rows untouched."""

from pingworks.llm.exact_dedup import drop_exact_copies
from pingworks.llm.shingle_join import drop_similar, similar_groups
from pingworks.llm.substring_dedup import drop_repeated_passages, repeated_passages

LONG = " ".join(f"w{i}" for i in range(60))
OTHER = " ".join(f"v{i}" for i in range(60))
ALONE = " ".join(f"u{i}" for i in range(60))

# Made-up rows: two without an id, one id with two texts, and one row twice.
ROWS = [(None, LONG), (None, ALONE), (7, LONG + " more"), (7, OTHER), (5, OTHER + " too"), (3, "short"), (3, "short")]


def _docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)


def test_similar_texts(spark):
    found = similar_groups(_docs(spark)).collect()
    assert sorted((r.id or 0, r.size, r.component or 0) for r in found) == [
        (0, 56, 0), (0, 56, 7), (3, 1, 3), (3, 1, 3), (5, 57, 5), (7, 56, 5), (7, 57, 7)]
    kept = [r.text.split()[0] for r in drop_similar(_docs(spark)).collect()]
    assert sorted(kept) == ["short", "u0", "v0", "w0"]


def test_equal_texts(spark):
    kept = drop_exact_copies(_docs(spark), keep="largest").collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in ROWS})


def test_repeated_passages(spark):
    found = sorted((r.id or 0, r.n_words, r.n_removed, r.text) for r in repeated_passages(_docs(spark)).collect())
    assert found == [(0, 60, 0, ALONE), (0, 60, 60, ""), (3, 1, 0, "short"), (3, 1, 0, "short"), (5, 61, 60, "too"),
                     (7, 60, 60, ""), (7, 61, 60, "more")]
    assert sorted(r.text for r in drop_repeated_passages(_docs(spark)).collect()) == sorted(f[3] for f in found)
