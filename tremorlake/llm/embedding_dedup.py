"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Every vector lives in the cell of its nearest centroid. It also visits each
other cell that could hold a vector within the threshold: those whose border is
near enough. So no link is lost at cell borders. Within a cell, blocks of
vectors are compared by matrix products, and only counts and a few links per
vector leave the task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.components import connected_components
from tremorlake.llm.stored import stored

THRESHOLD = 0.95

# Vectors in a block: what one task holds while others stream past it.
BLOCK = 4096

# Cells at most, and vectors per cell in the sample that k-means is fitted on.
# Cells beyond a block's size are cut into more blocks, so neither bounds the input.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 64


def unit_vectors(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centroids; an empty cell keeps its last centroid."""
    centroids = x[np.random.default_rng(seed).permutation(len(x))[:cells]].copy()
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        total = np.zeros_like(centroids)
        np.add.at(total, own, x)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centroids = np.where(norm > 1e-9, total / np.maximum(norm, 1e-9), centroids)
    return centroids


def comparable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows that can link: an id, and finite components, not all zero."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
        & F.exists("embedding", lambda v: v != 0))


def find_links(distinct: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links among distinct vectors (id, copies, embedding) of the same length.

    Every length has cells of its own, numbered on from those of shorter vectors. Rows are (a, b, links): to a vector's count add `links`, and a is linked
    with b, directly or through others, where b is not null.
    """
    size = F.size("embedding")
    totals = distinct.groupBy(size.alias("length")).count().orderBy("length").collect()
    fitted: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}  # first cell, centroids, distances
    n_cells = 0
    for length, total in totals:
        cells = min(MAX_CELLS, math.ceil(total / BLOCK))
        centroids = np.zeros((1, length))  # one cell takes every vector
        if cells > 1:
            sample = distinct.where(size == length).orderBy(F.xxhash64("id"), "id") \
                .limit(cells * SAMPLE_PER_CELL).toPandas()
            centroids = spherical_kmeans(unit_vectors(sample["embedding"]), cells)
        apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-12))
        fitted[length] = n_cells, centroids, apart
        n_cells += len(centroids)
    # An angle within the threshold crosses a border this far off at most.
    reach = math.sqrt(1 - threshold * threshold) + 1e-9

    def by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
        for batch in batches:
            yield from batch.groupby(batch["embedding"].map(len))

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, batch in by_length(batches):
            first, centroids, _ = fitted[length]
            near = unit_vectors(batch["embedding"]) @ centroids.T
            yield batch.assign(cell=first + near.argmax(axis=1))

    placed = distinct.mapInPandas(home, "id long, copies long, embedding array<float>, cell int")
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    blocks = np.array([math.ceil(sizes.get(c, 0) / BLOCK) for c in range(n_cells)])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector once as held in its block, and once for every block it is compared with."""
        for length, batch in by_length(batches):
            first, centroids, apart = fitted[length]
            near = unit_vectors(batch["embedding"]) @ centroids.T
            own = near.argmax(axis=1)
            # Counts can change with the sum order of a product, so a cell never has no block.
            many = np.maximum(blocks[first:first + len(centroids)], 1)
            block = batch["id"].to_numpy() % many[own]
            gap = (near[np.arange(len(own)), own][:, None] - near) / apart[own]
            later = np.arange(len(many))[None] > own[:, None]
            row, cell = np.nonzero((gap <= reach) & later)
            times = many[cell]
            other = [np.repeat(row, times), np.repeat(cell, times),
                     np.concatenate([np.arange(t) for t in times]) if len(times) else row]
            times = many[own] - block  # its own block and the later ones of its cell
            same = [np.repeat(np.arange(len(own)), times), np.repeat(own, times),
                    np.repeat(block, times) + np.concatenate([np.arange(t) for t in times])]
            held = [np.arange(len(own)), own, block]
            for role, (rows, to_cell, to_block) in enumerate((held, same, other)):
                for start in range(0, len(rows), 10_000):
                    cut = slice(start, start + 10_000)
                    out = batch.iloc[rows[cut]][["id", "copies", "embedding"]].copy()
                    out["cell"], out["block"] = first + to_cell[cut], to_block[cut]
                    out["role"] = min(role, 1)
                    out["inside"] = (role == 1) & (to_block[cut] == block[rows[cut]])
                    yield out

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, counts = None, None, None

        def tally() -> pd.DataFrame:
            some = np.flatnonzero(counts)
            return pd.DataFrame({"a": held[0][some], "b": None, "links": counts[some]})

        for batch in batches:
            for own, rows in batch.groupby(["cell", "block"], sort=False):
                if own != key:
                    if counts is not None:
                        yield tally()
                    key, held, counts = own, None, None
                first = rows[rows["role"] == 0]
                if len(first):
                    part = (first["id"].to_numpy(), first["copies"].to_numpy(),
                            unit_vectors(first["embedding"]))
                    held = part if held is None else tuple(
                        np.concatenate(pair) for pair in zip(held, part))
                    counts = np.zeros(len(held[0]), dtype=np.int64)
                    single = held[2].astype(np.float32)
                guests = rows[rows["role"] == 1]
                if held is None or not len(guests):
                    continue
                for start in range(0, len(guests), 512):
                    some = guests.iloc[start:start + 512]
                    x = unit_vectors(some["embedding"])
                    rough = x.astype(np.float32) @ single.T > threshold - 1e-4
                    r, c = np.flatnonzero(rough.any(axis=1)), np.flatnonzero(rough.any(axis=0))
                    ids = some["id"].to_numpy()[r]
                    linked = x[r] @ held[2][c].T >= threshold
                    # Inside one block each pair is met twice, and each vector meets itself.
                    linked &= ~some["inside"].to_numpy()[r][:, None] \
                        | (ids[:, None] < held[0][c][None])
                    i, j = np.nonzero(linked)
                    if not len(i):
                        continue
                    counts[c] += some["copies"].to_numpy()[r] @ linked
                    first_seen = linked.argmax(axis=1)
                    hubs = np.unique(first_seen[i] * np.int64(len(c)) + j)
                    hit = np.unique(i)
                    yield pd.DataFrame({
                        "a": np.concatenate([ids[hit], held[0][c][hubs // len(c)]]),
                        "b": np.concatenate([held[0][c][first_seen[hit]],
                                             held[0][c][hubs % len(c)]]),
                        "links": np.concatenate([(linked @ held[1][c])[hit],
                                                 np.zeros(len(hubs), np.int64)])})
        if counts is not None:
            yield tally()

    columns = ("id long, copies long, embedding array<float>, cell int, block int, "
               "role int, inside boolean")
    return (distinct.mapInPandas(visits, columns).repartition("cell", "block")
            .sortWithinPartitions("cell", "block", "role")
            .mapInPandas(compare, "a long, b long, links long"))


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of one length link when their cosine reaches the threshold. `component_id` is the
    smallest vec_id reachable by links, and that vector is kept. Equal vectors
    are compared as one and counted apart. Vectors that are null, zero or not
    finite link with nothing; a null vec_id is returned as it is. Rows that repeat a vec_id and vector count as one.
    """
    usable = comparable(vectors)
    groups = stored(
        usable.distinct()
        .groupBy(F.col("embedding").cast("array<float>").alias("embedding"))
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    found = stored(find_links(groups.select("id", "copies", "embedding"), threshold))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    component = connected_components(found.where("b is not null").select("a", "b")) \
        .withColumnRenamed("node", "id")
    result = groups.join(counts, "id", "left").join(component, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    members = usable.distinct().join(result, "embedding").groupBy("vec_id").agg(
        F.max("links").alias("links"), F.min("component").alias("component"))
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"),
                   F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
