"""Operators that compare texts or vectors with each other. All texts here are made up for the tests."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowaudit.llm import decontamination, line_dedup, linking, shingle_join, similar_sets, text_quality, vector_dedup
from rowaudit.llm.similar_sets import permutations

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to") for b in ("n", "ra", "st", "vel", "x", "mo")]


def some_text(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def edited(rng, text, changes):
    words = text.split(" ")
    for place in rng.sample(range(len(words)), changes):
        words[place] = "edit" + str(rng.random())
    return " ".join(words)


def smallest_in_reach(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (201, 202), (202, 201)]
    out = linking.components(spark.createDataFrame(links, "a long, b long"))
    want = smallest_in_reach({x for link in links for x in link} - {200}, [link for link in links if link != (200, 200)])
    assert {row.id: row.component for row in out.collect()} == want
    assert linking.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_documents_equal_a_full_comparison(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = some_text(rng, rng.randint(60, 200))
        texts += [base, base.upper(), *(edited(rng, base, rng.randint(1, 6)) for _ in range(5))]
    texts += [None, "", " ", "one two", "One  two", "one two three", some_text(rng, 20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as size", "2 as id")
    sets = {i: set(shingle_join.shingles(text).tolist()) for i, text in enumerate(texts)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_in_reach(sets, links)
    out = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.join_similar(docs).collect()}
    assert out == {i: (len(sets[i]), want[i]) for i in sets}
    assert shingle_join.join_similar(docs.limit(0)).count() == 0


def test_repeated_lines_stay_once(spark):
    rng = random.Random(6)
    shared, near = some_text(rng, 60), some_text(rng, 60)
    texts = [f"Short.\n{shared}\nOnly here is this one line", f"Short.\n {shared} ", f"{near}\nx", f"{near} more\n\nand this is a new line", None, "", near + "\n" + near]
    docs = spark.createDataFrame([(i, t, 0, 7) for i, t in enumerate(texts)], "doc_id long, text string, key int, copies int")
    out = {row.doc_id: row for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert [out[i].text for i in range(7)] == [texts[0], "", texts[2], "\nand this is a new line", None, "", ""]
    assert [out[i].lines_dropped for i in range(7)] == [0, 2, 0, 1, 0, 0, 2]
    assert [i for i in out if out[i].emptied] == [1, 6]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_a_letter_changed_in_the_middle_are_repeats(spark):
    rng = random.Random(13)
    pairs = []
    for size in range(60, 151, 3):
        line = (some_text(rng, 60)[: size - 1] + "k").replace("  ", " k")
        start = line.index(" ", size // 2) + 1
        pairs.append((line, f"{line[:start]}q{line[start + 1 :]}"))
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(line for pair in pairs for line in pair)], "doc_id long, text string")
    out = {row.doc_id: row.lines_dropped for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert out == {i: i % 2 for i in range(2 * len(pairs))}


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    texts = ["\u4eca\u5929\u5929\u6c14\u5f88\u597d\nAll rights reserved.\n---", "All rights reserved.\n---\nnew", "\u4eca\u5929\u5929\u6c14\u5f88\u597d\nown"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert out == {0: texts[0], 1: "---\nnew", 2: "own"}


def test_documents_that_share_an_id_lose_only_their_own_lines(spark):
    rng = random.Random(9)
    shared, own = some_text(rng, 40), some_text(rng, 40)
    rows = [(1, shared), (2, f"x\n\n{shared}\n{own}"), (2, own[:90]), (2, None), (3, f"{own[:90]}\nz"), (3, f"{own[:90]}\nz"), (None, shared)]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, _places string, emptied int")
    out = line_dedup.drop_repeated_lines(docs, emptied="gone")
    assert out.columns == [*docs.columns, "lines_dropped", "gone"]
    texts = sorted((row.doc_id or 0, row.text or "", row.lines_dropped, row.gone) for row in out.collect())
    assert texts == sorted(
        [(0, shared, 0, False), (1, "", 1, True), (2, f"x\n\n{own}", 1, False), (2, own[:90], 0, False), (2, "", 0, False), (3, "z", 1, False), (3, "z", 1, False)]
    )


def test_vectors_link_as_in_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_SIZE", 20)
    monkeypatch.setattr(vector_dedup, "BLOCK_SIZE", 15)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(60, 8))
    vectors = np.vstack((base, base[:30] + rng.normal(0, 0.05, (30, 8)), base[:10], base[:1] + rng.normal(0, 0.03, (40, 8))))
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(unit)), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    ids = [row[0] for row in rows]
    want, degree = smallest_in_reach(ids, links), {i: sum(i in link for link in links) for i in ids}
    out = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in vector_dedup.near_duplicates(df).collect()}
    assert out == {i: (degree[i], want[i], want[i] == i) for i in ids}
    assert vector_dedup.near_duplicates(df.limit(0)).count() == 0


def test_near_lines_equal_a_full_comparison(spark):
    rng = random.Random(21)
    lines = []
    for _ in range(25):
        base = some_text(rng, rng.randint(6, 40))
        places = [rng.sample(range(len(base)), rng.randint(1, 3)) for _ in range(4)]
        lines += [base, *("".join("#" if i in changed else c for i, c in enumerate(base)) for changed in places)]
    rng.shuffle(lines)
    sets = [set(line_dedup.line_shingles(line).tolist()) for line in lines]
    links = [(a, b) for a, b in combinations(range(len(lines)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = smallest_in_reach(range(len(lines)), links)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    out = {row.doc_id: row.emptied for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert out == {i: group[i] != i for i in range(len(lines))}
    assert 10 < sum(out.values()) < 100


def test_lines_that_share_only_common_words_are_not_compared(spark, monkeypatch):
    rng = random.Random(31)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(100)]
    lines = [" ".join(rng.choices(words, k=45)) for _ in range(1_000)]
    compared = []

    def counted(lines, *others):
        compared.append(lines.count())
        return similar_sets.similar_groups(lines, *others)

    monkeypatch.setattr(line_dedup, "similar_groups", counted)
    docs = spark.createDataFrame(list(enumerate([*lines, lines[0] + " end"])), "doc_id long, text string")
    assert [row.doc_id for row in line_dedup.drop_repeated_lines(docs).where("lines_dropped > 0").collect()] == [1_000]
    assert 2 <= compared[0] < 100


def test_lines_hashed_together_get_the_same_bands_as_alone():
    rng = random.Random(32)
    lines = ["abcde", *(some_text(rng, rng.randint(3, 50)) for _ in range(20)), "\u4eca\u5929\u5929\u6c14\u5f88\u597d", "vwxyz"]
    factors = permutations(line_dedup.MINIMA)
    alone = np.concatenate([line_dedup._band_keys([line], factors) for line in lines])
    assert (line_dedup._band_keys(lines, factors) == alone).all()


def test_leaks_with_other_numbers_and_names(spark):
    question = "A train leaves with {} and travels {} km in 2 hours before it stops for {} at the old station gate."
    items = spark.createDataFrame([(1, question.format("Anna", 60, "Anna")), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [
        "Hm. " + question.format("Anna", 60, "Anna"),
        "Hm. " + question.format("Peter", 75, "Peter") + " Yes.",
        question.format("Peter", 75, "Paul"),
        "A train leaves with nobody.",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, item int, place int")
    assert sorted((row.doc_id, row.item_id) for row in decontamination.leaks(docs, items).collect()) == [(0, 1), (1, 1)]
    assert decontamination.leaks(docs.limit(0), items).count() == 0 == decontamination.leaks(docs, items.limit(0)).count()


def test_sets_of_many_lines_are_those_of_each_line():
    rng = random.Random(33)
    lines = ["", "abcd", *(some_text(rng, rng.randint(1, 60)) for _ in range(30)), "Aaaaaaaaaa", "xyz"]
    together = [found.tolist() for found in line_dedup.shingle_sets(lines)]
    assert together == [line_dedup.line_shingles(line).tolist() for line in lines]
    texts = [line.lower() for line in lines]
    assert [len(found) for found in together] == [len({text[i : i + 5] for i in range(len(text) - 4)}) for text in texts]


def test_few_sets_link_as_many_do():
    rng = np.random.default_rng(34)
    for _ in range(50):
        base = rng.choice(10**6, 40, replace=False)
        sets = [np.unique(np.append(base[rng.integers(0, 6) :], rng.choice(10**6, rng.integers(0, 6)))).astype(np.uint64) for _ in range(6)]
        sets.append(np.empty(0, np.uint64))
        few = similar_sets.connecting_links(sets, range(7), 80)
        many = similar_sets.SignatureTree(sets, range(7), 80).find()
        assert smallest_in_reach(range(7), few) == smallest_in_reach(range(7), many)


def test_templates_are_computed_once_for_each_text(spark):
    texts = spark.range(3).select("id", F.concat_ws(" ", F.lit("the cat sat on the mat beside dog"), "id").alias("text"))
    windows = decontamination._text_windows(texts).where("as_plain is not null")
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1
    assert sorted((row.id, row.place) for row in windows.collect()) == [(id, place) for id in range(3) for place in (0, 1)]


def test_leaks_whose_sentences_start_with_another_name(spark):
    question = "{0} has 12 apples. {0} gives 5 to Ann. How many apples does {0} keep?"
    short = "{} sells nine red boats to an old sailor."
    items = spark.createDataFrame([(1, question.format("Tom")), (2, short.format("Tom"))], "item_id long, text string")
    texts = [question.format("Bob"), "So it goes. " + short.format("Eve"), question.format("Bob").replace("does Bob", "does Eve")]
    items = items.union(spark.createDataFrame([(3, "The harbour master counts nine red boats every evening.")], items.schema))
    texts.append("They say the harbour master counts nine red boats every evening.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((row.doc_id, row.item_id) for row in decontamination.leaks(docs, items).collect()) == [(0, 1), (1, 2), (3, 3)]


def test_leaks_of_a_part_that_goes_on_differently(spark):
    part = "Anna walks along the old stone wall until she reaches the small green gate near the river bank"
    items = spark.createDataFrame([(1, f"{part} where Anna counts seven ships and Anna waves.")], "item_id long, text string")
    texts = [f"{part} where Maria counts no ships.", f"{part}. It was late and dark, so Maria went home."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(row.doc_id for row in decontamination.leaks(docs, items).collect()) == [0, 1]


def test_short_items_and_lists_of_numbers(spark):
    items = [(1, "Who wrote the old song?"), (2, "Sort these numbers: 15, 3, 8, 21, 7, 40, 2, 19, 33, 5, 12, 27."), (3, "15 3 8 21 7 40 2 19 33 5"), (4, "Why?")]
    rainfall = "It rained 12 3 4 18 2 9 14 6 30 1 7 5 22 10 13 mm."
    texts = ["He asked: who wrote the old song, then?", rainfall, "Sort these numbers: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12.", "15, 3, 8, 21, 7, 40, 2, 19, 33, 5", "Who wrote an old song? Why?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 1), (2, 2), (3, 3)]


def test_verbatim_leaks_equal_a_plain_search(spark):
    rng = random.Random(11)
    items = [(i, some_text(rng, rng.randint(4, 30))) for i in range(30)]
    texts = [some_text(rng, 50) for _ in range(60)]
    for i in range(0, 60, 2):
        texts[i] += f" {items[rng.randrange(30)][1]}. {some_text(rng, 9)}"
    want = sorted((i, item) for i, text in enumerate(texts) for item, words in items if f" {words}" in f" {text}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == want


def test_quality_model_sums_to_one_and_rejects_noise(spark):
    rng = random.Random(8)
    short = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a a")], "doc_id long, text string")
    every = [" ".join(words) or " " for size in range(11) for words in product("ax", repeat=size)]
    every_row = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string").withColumn("version", text_quality.version_of("doc_id", "text"))
    scored = text_quality.perplexities(every_row, text_quality.fit(short, model=F.lit(1)), model=F.lit(1))
    chances = [row.perplexity ** -(len(row.text.split()) + 1) for row in every_row.join(scored, "version").collect()]
    assert len(chances) == len(every) and np.isclose(sum(chances), 1, atol=0.02)
    texts = [(i, some_text(rng, 80), "en") for i in range(40)] + [(50, "#%&!" * 60, "en"), (51, None, "en"), (52, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    kept = {row.doc_id: row.kept for row in text_quality.judge(docs, trusted).collect()}
    assert sum(kept[i] for i in range(40)) >= 34 and not (kept[50] or kept[51] or kept[52])


def test_quality_needs_words_in_order(spark):
    rng = random.Random(12)
    follows = {word: rng.sample(WORDS, 3) for word in WORDS}

    def ordered():
        words = [rng.choice(WORDS)]
        while len(words) < 80:
            words.append(rng.choice(follows[words[-1]]))
        return words

    texts = [ordered() for _ in range(60)]
    shuffled = [rng.sample(words, len(words)) for words in texts[50:]]
    docs = spark.createDataFrame([(i, " ".join(words), "en") for i, words in enumerate(texts + shuffled)], "doc_id long, text string, lang string")
    kept = {row.doc_id: row.kept for row in text_quality.judge(docs, docs.where("doc_id < 50").select("doc_id")).collect()}
    assert sum(kept[i] for i in range(50, 60)) >= 8 and not any(kept[i] for i in range(60, 70))


def plain_perplexity(training, text):
    """Modified Kneser-Ney over up to three words, straight from its definition."""

    def windows(line, size):
        words = ["<s>", "<s>", *line.split(), "</s>"]
        return [tuple(words[end - size : end]) for end in range(3, len(words) + 1)]

    counts = {3: Counter(gram for line in training for gram in windows(line, 3))}
    for size in (2, 1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    off = {}
    for size, grams in counts.items():
        n = Counter(grams.values())
        off[size] = [0, 0.5, 1, 1.5]
        if all(n[i] for i in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimate = [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
            if all(0 < estimate[i] < i for i in (1, 2, 3)):
                off[size] = estimate

    def chance(gram):
        size = len(gram)
        if not size:
            return 1 / (len(counts[1]) + 1)
        after = [n for other, n in counts[size].items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = counts[size][gram]
        left = sum(off[size][min(m, 3)] for m in after)
        return (n - off[size][min(n, 3)] + left * chance(gram[1:])) / sum(after)

    return np.exp(-np.mean([np.log(chance(gram)) for gram in windows(text, 3)]))


def test_quality_equals_the_plain_formula(spark):
    rng = random.Random(21)
    common = WORDS[:12]
    training = [" ".join(rng.choice(common[: rng.randint(2, 12)]) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    asked = [*training[:5], "new words only", f"{common[0]} new {common[1]} {common[0]}", common[3], " "]
    fitted = text_quality.fit(spark.createDataFrame([(text,) for text in training], "text string"), model=F.lit(0))
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").withColumn("version", text_quality.version_of("doc_id", "text"))
    found = {row.text: row.perplexity for row in rows.join(text_quality.perplexities(rows, fitted), "version").collect()}
    assert found == pytest.approx({text: plain_perplexity(training, text) for text in asked})


def test_quality_without_trusted_text_keeps_nothing(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    judged = text_quality.judge(docs, docs.where("doc_id = 2").select("doc_id")).collect()
    assert sorted((row.doc_id, row.perplexity, row.threshold, row.kept) for row in judged) == [(1, None, None, False), (2, None, None, False)]
    assert text_quality.judge(docs.where("false"), docs.select("doc_id")).count() == 0
