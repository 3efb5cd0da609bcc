"""Operators that compare rows with each other, and the pipeline. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from surveyweave.llm import components, line_dedup, near_duplicates, vector_search


def test_repeated_passages_stay_where_they_are_first(spark):
    texts = [
        (1, "a\nb\nc\nown"), (2, "new\na\nb\nc\nd\nend"), (3, "b\nc\nd"), (4, None), (5, ""), (6, "\n\n\n\n"), (7, "\n\n\n\n"),
        (8, "same"), (9, "same"), (10, "q\nr\ns"), (10, "q\nr\ns"), (None, "a\nb\nc"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = line_dedup.remove_repeated_lines(docs).collect()
    found = sorted(((r.doc_id or 0, r.text, r.n_removed_lines) for r in rows), key=str)
    assert found == sorted([
        (0, "a\nb\nc", 0), (1, "own", 3), (2, "new\nd\nend", 3), (3, "", 3), (4, None, 0), (5, "", 0), (6, "\n\n\n\n", 0),
        (7, "\n\n\n\n", 0), (8, "same", 0), (9, "", 1), (10, "q\nr\ns", 0), (10, "q\nr\ns", 0),
    ], key=str)


def test_repeated_passages_within_lines_are_found(spark):
    passage = "The river is wide. Nobody swims here! Is it cold?"
    texts = [
        passage, f"One start. {passage} One end.", f"Two start. {passage}\nNext line.", f"First line.\n{passage} Three end.",
        f"Four start. {passage}", "By J. R. R. Tolkien and others.", "Not by J. R. R. Martin.",
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = sorted(line_dedup.remove_repeated_lines(docs).collect())
    assert [r.text for r in rows] == [
        passage, "One start. One end.", "Two start.\nNext line.", "First line.\nThree end.", "Four start.", *texts[5:],
    ]
    assert [r.n_removed_lines for r in rows] == [0, 3, 3, 3, 3, 0, 0]


def _groups(texts, words):
    """Smallest id of each text's group, over all pairs."""
    sets = []
    for _, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [min(texts[j][0] for j in range(len(texts)) if group[j] == g) for g in group]
    return sorted((texts[i][0], len(sets[i]), ids[i]) for i in range(len(texts)))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(400)}"
    texts = []
    for size in (60, 5, 2, 1, 1, 1):  # copies with more and more changed words: some links only reach the original
        base = [word() for _ in range(80)]
        for k in range(size):
            copy = list(base)
            for _ in range(k % 9):
                copy[rng.randrange(80)] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    texts = [*enumerate([*texts, None, "", " ", "One", "one", "one two", texts[0]])]
    texts += [texts[0], texts[0]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    expected = _groups(texts, 2)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(docs, words=2).collect()]
    assert sorted(kept) == sorted({c for _, _, c in expected})
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).isEmpty()


def test_small_near_duplicate_jobs_start_few_tasks(spark, monkeypatch):
    rng = random.Random(13)
    bases = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(150)]
    texts = [*enumerate(" ".join([*base[:-1], f"end{k}"]) for base in bases for k in range(2))]
    files, write = [], near_duplicates.stored

    def counted(df, name):
        table = write(df, name)
        files.append((name, len(table.inputFiles())))
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    monkeypatch.setattr(components, "stored", counted)
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(i, i - i % 2) for i in range(300)]
    assert [x for x in files if x[1] > spark.sparkContext.defaultParallelism] == []


def test_components_equal_a_search_and_leave_stars_alone(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (160, 159), (3, 2)], "a long, b long")
    found = components.components(links).collect()
    assert sorted(map(tuple, found)) == [*((i, 0) for i in range(1, 41)), *((i, 100) for i in range(101, 161))]

    written, write = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or write(df, name))
    again = components.components(spark.createDataFrame(found, "a long, b long")).collect()
    assert sorted(again) == sorted(found) and len(written) == 1
    assert components.components(links.limit(0)).isEmpty()


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[100][1]) for i in range(300, 340)]  # ties
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [math.nan] * 6), (403, [math.inf] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(vector_search.whole_numbers(frame), F.col("vec_id") % 100 == 0).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows[:340]}
    expected = []
    for q in (0, 100, 200, 300):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k(vector_search.whole_numbers(frame.limit(0)), F.lit(True)).isEmpty()


def test_stages_take_odd_rows_and_clashing_columns(spark):
    text = "\n".join(f"line{i} says{i % 7} something{i % 5} else" for i in range(30))
    rows = [(1, text, "en", "a", 1, 5, "x"), (2, text, "en", "a", 1, 5, "x"), (3, None, None, None, None, None, None), (None, "", "en", "a", 0, 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _hash long, spans string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, "")
            assert result.columns == docs.columns and result.count() <= table.count(), name
    first = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert [r.doc_id for r in corpus_pipeline.drop_repeated_passages(spark, first, "").collect()] == [1]


def test_documents_without_an_id_of_their_own_stay_apart(spark):
    # Made-up documents: three different ones without an id, two that share one, and a copy.
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (9, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in near_duplicates.keep_one_of_each(docs).collect()) == sorted(texts)


def test_lines_are_the_same_with_and_without_a_mark(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choice(["ab", "c", ".", "!", "?", '"', "”", " ", "  ", "\t", "\n", "。", "J.", "é"]) for _ in range(60)) for _ in range(400)]
    rows = spark.createDataFrame([(t, "￿ " + t) for t in texts], "a string, b string")
    for a, b in rows.select(line_dedup._lines(F.col("a")), line_dedup._lines(F.col("b"))).collect():
        assert [b[0][2:], *b[1:]] == a
