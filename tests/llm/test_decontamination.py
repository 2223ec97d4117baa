"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random

import pytest

from footfall.llm import decontamination
from footfall.llm.decontamination import drop_contaminated, find_benchmark_overlap
from footfall.operators import joins
from tests.llm.support import collect_sorted, documents, split_normalized_words
from tests.support.rows import table, values

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


def brute_force_contamination(text, items, width):
    doc_words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return len(doc_words), len(hit_positions), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize(
    ("width", "gram", "tiny_limits"), [(10, 5, False), (6, 2, True)]
)
def test_overlap_matches_brute_force(monkeypatch, spark, width, gram, tiny_limits):
    if tiny_limits:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "_MOST_BITMAP_BYTES", 8)
    rng = random.Random(3)
    # The two long words cause a hash collision because they differ only in the middle.
    vocabulary = ["a", "A", "é", "É", "beginning1andtheend", "beginning2andtheend"]

    def random_text(word_count):
        separators = rng.choices([" ", ", ", "\n", "_"], k=word_count)
        return "".join(rng.choice(vocabulary) + separator for separator in separators)

    items = [
        (item_id, random_text(rng.choice([0, 4, 5, 9, 10, 11, 30])))
        for item_id in range(25)
    ]
    texts = [
        random_text(rng.randrange(20))
        + rng.choice(items)[1][rng.randrange(20) :]
        + random_text(9)
        for _ in range(200)
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items), width, gram
    )
    assert [
        (
            row.n_words,
            row.n_hit,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in collect_sorted(overlap_df)
    ] == [brute_force_contamination(text, items, width) for text in texts]


def test_matches_merge_into_spans_within_document_boundaries(spark):
    halves = TWELVE_WORDS.split(" six ")
    texts = [
        f"x {TWELVE_WORDS.upper()}! y {TWELVE_WORDS}",
        f"{halves[0]} six",
        halves[1],
        None,
        "",
        "Yes, yes",
    ]
    items = [
        (10, TWELVE_WORDS),
        (9, TWELVE_WORDS),
        (9, TWELVE_WORDS),
        (None, "yes"),
        (1, None),
        (2, "?!"),
    ]
    results = collect_sorted(
        find_benchmark_overlap(documents(spark, texts), benchmark(spark, items))
    )
    assert [(row.n_hit, row.spans, row.item_ids) for row in results] == [
        (24, [(1, 13), (14, 26)], ["10", "9"]),
        *[(0, [], [])] * 4,
        (2, [(0, 2)], [""]),
    ]


def test_only_contaminated_documents_are_dropped(spark):
    docs = documents(spark, [TWELVE_WORDS, TWELVE_WORDS.replace("ten", "x"), None])
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, TWELVE_WORDS)]))
    assert values(clean_df, "doc_id") == [(1,), (2,)]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3
