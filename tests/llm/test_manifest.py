"""The hash tree against one built in plain Python. All rows are made up for the tests."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from rowaudit.llm import merkle_manifest

COLUMNS = ["doc_id", "source", "text"]


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_hash(row):
    return hashed(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, place):
    for level in tree[:-1]:
        run = place // 16 * 16
        yield level[run:place], level[place + 1 : run + 16]
        place //= 16


def expected(rows, changed):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, row_hash(row), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for *_, leaf, _ in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = []
    for at, name in enumerate(names):
        for place, (*_, leaf, row) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            path = [*siblings(trees[name], place), *siblings(top, at)]
            folded = row_hash(changed(row))
            for before, after in path:
                folded = hashed(*before, folded, *after)
            proof = hashed(*(sibling for before, after in path for sibling in before + after))
            found.append((row[0], leaf, trees[name][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(found, key=str)


def proven(spark, rows, lowered):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("hash", F.lit("another column"))
    found = merkle_manifest.row_hash(COLUMNS, {"text": F.when(F.col("doc_id") % lowered == 0, F.lower("text")).otherwise(F.col("text"))})
    leaves = table.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), found.alias("found"), merkle_manifest.row_hash(COLUMNS).alias("hash"))
    return sorted((tuple(row) for row in merkle_manifest.prove(merkle_manifest.build(leaves)).collect()), key=str)


def test_proofs_equal_a_plain_hash_tree(spark):
    rows = [(i, "large", f"Text {i}") for i in range(300)] + [(i, None, None) for i in range(17)] + [(5, "one", "Alone \xe9")]
    rows += [(7, "ties", "B"), (7, "ties", "A"), (7, "ties", "A"), (None, "ties", ""), (-3, "", "empty name")] + [(i, f"s{i}", "x") for i in range(20)]

    def changed(row):
        return (*row[:2], row[2].lower()) if row[0] is not None and row[0] % 3 == 0 and row[2] is not None else row

    want = expected(rows, changed)
    assert proven(spark, rows, 3) == want
    assert {verified for *_, verified in want} == {True, False}


def test_small_trees(spark):
    for rows in ([(1, "a", "One")], [(i, "a", "same") for i in range(16)], [(1, "a", "x"), (1, None, "x")]):
        assert proven(spark, rows, 100) == expected(rows, lambda row: row)
    leaves = spark.createDataFrame([], "tree string, id long, hash string, found string")
    assert merkle_manifest.build(leaves) is None
