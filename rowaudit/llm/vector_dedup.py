"""Near-duplicate vectors: spherical k-means cells, blocked cosines inside them.

Equal vectors are compared once, as one. A vector is also a guest in every cell
whose border is near enough for a partner to lie beyond it, so no link is lost
between cells. Large cells are compared block by block, in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.llm.linking import components
from rowaudit.llm.storage import saved

#: Vectors that a cell should hold, and vectors that the centres are fitted on at most.
CELL_SIZE = 1_000
SAMPLE_SIZE = 20_000
#: Vectors of a block; two blocks are compared at a time.
BLOCK_SIZE = 2_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their members."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """For each unit vector the cells to compare it in, its own first.

    A partner at distance r or less can lie in another cell only if the vector
    is within r of the plane between the two centres.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-6
    between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    cosines = vectors @ centres.T
    home = cosines.argmax(axis=1)
    lead = cosines[np.arange(len(vectors)), home][:, None] - cosines
    near = lead <= reach * between[home]
    near[np.arange(len(vectors)), home] = False
    return [np.concatenate(([own], np.flatnonzero(row))) for own, row in zip(home, near)]


def _spanning_links(close: np.ndarray, ids: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the rows and columns of ``close`` as all of its links do."""
    links = []
    rows_left, columns_left = close.any(axis=1), np.ones(close.shape[1], bool)
    while rows_left.any():
        first = int(rows_left.argmax())
        rows = np.array([first])
        while len(rows):
            rows_left[rows] = False
            columns = np.flatnonzero(close[rows].any(axis=0) & columns_left)
            columns_left[columns] = False
            links += [(int(ids[rows[close[rows, c].argmax()]]), int(others[c])) for c in columns]
            hit = close[:, columns].any(axis=1) & rows_left if len(columns) else np.zeros(len(close), bool)
            rows = np.flatnonzero(hit)
            links += [(int(ids[r]), int(others[columns[close[r, columns].argmax()]])) for r in rows]
    return links


def near_duplicates(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", group: str = "label", min_cosine: float = 0.98
) -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their groups are equal and their cosine is at least
    ``min_cosine``. Vectors that are null, zero, or hold null or non-finite
    values, and those with a null group, link with nothing. ``component_id`` is
    the smallest id within reach, and that vector is the one kept.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(group).isNotNull() & F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id).alias("id"), F.col(group).alias("group"), F.when(usable, values).alias("v"))
    classes = saved(
        rows.where("v is not null").groupBy("group", "v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
        "vector-classes",
    )
    links, counts = _compare(classes, min_cosine)
    found = components(links)
    linked = (
        classes.join(counts, "rep", "left")
        .join(found.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            "group",
            "v",
            (F.coalesce("n", "copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    result = rows.join(saved(linked, "vector-links"), ["group", "v"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _compare(classes: DataFrame, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Links that connect the classes, and for each class the vectors within reach, itself included."""
    spark = classes.sparkSession
    sizes = classes.groupBy("group", F.size("v").alias("width")).count()
    total = sizes.agg(F.max("count")).first()[0] or 0
    widths = [row.width for row in sizes.select("width").distinct().collect()]
    sample = classes.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE_SIZE).select("v").collect()
    cells = max(1, min(total // CELL_SIZE, SAMPLE_SIZE // 10))
    centres = {
        width: fit_centres(unit_rows(np.array([row.v for row in sample if len(row.v) == width])), cells)
        for width in widths
        if any(len(row.v) == width for row in sample)
    }
    shared = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("array<int>")
    def cells_for(values: pd.Series) -> pd.Series:
        answers: list = [np.array([0])] * len(values)
        for width in set(map(len, values)):
            if width in shared.value:
                places = [i for i, value in enumerate(values) if len(value) == width]
                found = cells_of(unit_rows(np.stack(values.iloc[places])), shared.value[width], min_cosine)
                for place, cell in zip(places, found):
                    answers[place] = cell
        return pd.Series(answers)

    placed = classes.withColumn("cells", cells_for("v")).select(
        "group", "v", "rep", "copies", F.size("v").alias("width"), F.posexplode("cells").alias("guest", "cell")
    )
    placed = saved(placed.withColumn("guest", F.col("guest") > 0), "vector-cells")
    cell = ["group", "width", "cell"]
    blocks = placed.groupBy(cell).agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    dealt = placed.join(blocks, [c for c in cell]).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Each block of a cell's own vectors meets each block of all its vectors.
    probes = dealt.where("not guest").select(*cell, "rep", "copies", "v", F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("probe"))
    bases = dealt.select(*cell, "rep", "copies", "v", every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("probe"))
    schema = T.StructType().add("a", "long").add("b", "long").add("n", "long")

    def compare(pairs: pd.DataFrame) -> pd.DataFrame:
        own, all_ = pairs[pairs["probe"]], pairs[~pairs["probe"]]
        if own.empty or all_.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        close = unit_rows(np.stack(own["v"])) @ unit_rows(np.stack(all_["v"])).T >= min_cosine
        ids, others = own["rep"].to_numpy(), all_["rep"].to_numpy()
        close |= ids[:, None] == others  # rounding must not part a vector from itself
        links = _spanning_links(close, ids, others)
        reach = close @ all_["copies"].to_numpy()
        return pd.DataFrame(
            {
                "a": np.concatenate((ids, [a for a, _ in links])),
                "b": np.concatenate((ids, [b for _, b in links])),
                "n": np.concatenate((reach, np.zeros(len(links)))),
            }
        ).astype("int64")

    met = saved(probes.unionByName(bases).groupBy(*cell, "i", "j").applyInPandas(compare, schema), "vector-pairs")
    return met.where("a <> b").select("a", "b"), met.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
