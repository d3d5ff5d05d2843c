"""Exact top-k inner product search using dual cover trees, with the top level distributed across the cluster.

1. Queries and data are indexed together. Each vector is assigned to the *cell* of its nearest landmark,
   and a cell's covering radius is computed over all its data. Large cells are hash-partitioned into
   several *blocks*.
2. Each block builds one cover tree of its queries and one of its data, and runs a dual-tree search. That
   gives every query a score lower bound (stored in ``floors``): the k-th best score within its block.
3. Each query tree is pruned against the cells, using the minimum lower bound of each group of queries,
   and is replicated only to the blocks of the remaining cells. Every data tree is shuffled once, and its
   search starts from the lower bounds.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyweek.llm.arrays import Batches, list_column, lengths_to_offsets, concat_ranges
from tallyweek.llm.corpus import deterministic_sample, write_step
from tallyweek.llm.cover_tree import (
    LOWEST,
    SCORE_BATCH_SIZE,
    CoverTree,
    DualTreeSearch,
    build_tree,
    find_candidate_balls,
)
from tallyweek.operators.frames import top_k

CELL_ASSIGNMENT_SCHEMA = (
    "vec_id long, vector array<long>, is_query boolean, cell long, distance double"
)
TREE_SCHEMA = ", ".join(
    f"{name} array<{'double' if name == 'radii' else 'long'}>"
    for name in CoverTree._fields
)
INDEX_SCHEMA = f"block long, is_query boolean, {TREE_SCHEMA}, floors array<long>, cells array<long>"


@dataclass(frozen=True)
class JointIndex:
    """The persisted ``trees`` of all ``blocks``, and the ``first_block`` and block count (``parts``) of all ``cells``."""

    trees: DataFrame
    cells: DataFrame
    blocks: int

    def visits(self) -> DataFrame:
        """Replicate each query tree to every ``block`` that may contain one of its results."""
        query_cells_df = (
            self.trees.filter("is_query")
            .withColumn("cell", explode("cells"))
            .join(self.cells, "cell")
        )
        block_id = explode(
            sequence("first_block", col("first_block") + col("parts") - 1)
        )
        return query_cells_df.select(
            block_id.alias("block"), "is_query", *CoverTree._fields, "floors"
        )


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or a component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


def find_top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 8192,
    max_landmarks: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. A block holds
    up to about ``block_rows`` vectors. The landmarks are a sample of at most ``max_landmarks`` data
    vectors, and are the only vectors collected to the driver. They affect pruning but never the results.

    Ties are broken by the smaller ``vec_id``, and a query returns fewer than ``k`` rows only if there are
    too few candidates. Rows with a null id, vector or component are dropped, and rows are deduplicated
    by id, keeping the minimum vector. Short vectors are zero-padded, and scores saturate at the 64-bit
    limits. If either input is empty, so is the result.
    """
    index = build_joint_index(
        queries_df, data_df, k, skip_own_id, block_rows, max_landmarks
    )
    candidates_df = (
        index.trees.filter("NOT is_query")
        .drop("cells")
        .unionByName(index.visits())
        .repartition(max(index.blocks, 1), "block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(
            partial(_search_blocks, k=k, skip_own_id=skip_own_id),
            "query_id long, vec_id long, score long",
        )
    )
    top_k_df = top_k(candidates_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def build_joint_index(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    skip_own_id: bool,
    block_rows: int,
    max_landmarks: int,
) -> JointIndex:
    """Build and persist the trees for :func:`find_top_inner_products`, with each query tree's candidate cells."""
    if min(k, block_rows, max_landmarks) < 1:
        raise ValueError("k, block_rows and max_landmarks must be positive.")
    n_landmarks = min(data_df.count() // block_rows + 1, max_landmarks)
    queries_df = _clean_vectors(queries_df)
    data_df = _clean_vectors(data_df)
    landmarks = _to_matrix(
        deterministic_sample(data_df, n_landmarks, "vec_id")
        .toArrow()["vector"]
        .combine_chunks()
    ).astype(float)
    vectors_df = queries_df.withColumn("is_query", lit(True)).union(
        data_df.withColumn("is_query", lit(False))
    )
    vectors_df = vectors_df if len(landmarks) else vectors_df.limit(0)
    assigned_df = write_step(
        vectors_df.mapInArrow(
            partial(_assign_cells, landmarks=landmarks), CELL_ASSIGNMENT_SCHEMA
        )
    )

    block_counts = np.zeros(len(landmarks), np.int64)
    radii = np.full(len(landmarks), np.nan)
    radius = F.max(when(~col("is_query"), col("distance")))
    for cell, *cell_stats in (
        assigned_df.groupBy("cell").agg(ceil(count("*") / block_rows), radius).collect()
    ):
        block_counts[cell], radii[cell] = cell_stats
    layout = pa.table(
        {
            "cell": np.arange(len(block_counts)),
            "first_block": lengths_to_offsets(block_counts)[:-1],
            "parts": block_counts,
        }
    )
    # Safe to broadcast: one row per landmark, regardless of the data size.
    cells_df = broadcast(data_df.sparkSession.createDataFrame(layout))

    def build_trees(block: pa.Table) -> pa.Table:
        return _build_block_trees(block, landmarks, radii, k, skip_own_id)

    block_id = col("first_block") + pmod(xxhash64("vec_id"), "parts")
    n_blocks = int(block_counts.sum())
    bucketed_df = assigned_df.join(cells_df, "cell").select(
        block_id.alias("block"), "is_query", "vec_id", "vector"
    )
    trees_df = (
        bucketed_df.repartition(max(n_blocks, 1), "block")
        .groupBy("block")
        .applyInArrow(build_trees, INDEX_SCHEMA)
    )
    return JointIndex(write_step(trees_df), cells_df, n_blocks)


def _clean_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate by id. Vectors are shuffled only if there are duplicate ids."""
    df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna(subset="vec_id")
    valid_df = df.filter(forall("vector", lambda x: x.isNotNull()))
    if df.groupBy("vec_id").count().filter("count > 1").count() == 0:
        return valid_df
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(list_array: pa.ListArray, min_width: int = 1) -> np.ndarray:
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), lengths.max(initial=min_width)), np.int64)
    vectors[np.arange(len(list_array)).repeat(lengths), concat_ranges(0, lengths)] = (
        list_array.flatten().to_numpy()
    )
    return vectors


def _assign_cells(batches: Batches, landmarks: np.ndarray) -> Batches:
    width = landmarks.shape[1]
    squared_norms = np.einsum("ij,ij->i", landmarks, landmarks)
    for batch in batches:
        for start in range(0, len(batch), SCORE_BATCH_SIZE):
            chunk = batch.slice(start, SCORE_BATCH_SIZE)
            points = _to_matrix(chunk["vector"], width).astype(float)
            cells = (squared_norms - 2 * points[:, :width] @ landmarks.T).argmin(axis=1)
            points[:, :width] -= landmarks[cells]
            columns = [*chunk.columns, cells, np.linalg.norm(points, axis=1)]
            yield pa.record_batch(columns, [*chunk.column_names, "cell", "distance"])


def _build_block_trees(
    table: pa.Table, landmarks: np.ndarray, radii: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    """Return one row for the block's data tree and one for its query tree. Cells without data have a NaN radius."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["vector"].combine_chunks())
    is_query = table["is_query"].to_numpy()
    block_id = table["block"][0].as_py()
    data_tree, query_tree = (
        build_tree(ids[mask], vectors[mask]) if mask.any() else None
        for mask in (~is_query, is_query)
    )
    serialized_trees = (
        [_serialize_tree(block_id, False, data_tree, ids[:0], ids[:0])]
        if data_tree
        else []
    )
    if query_tree:
        lower_bounds = np.full(len(query_tree.ids), LOWEST)
        if data_tree:
            search = DualTreeSearch(query_tree, data_tree, k, skip_own_id)
            search.run()
            lower_bounds = search.scores[:, -1]
        data_cells = np.flatnonzero(~np.isnan(radii))
        candidate_cells = data_cells[
            find_candidate_balls(
                query_tree, lower_bounds, landmarks[data_cells], radii[data_cells]
            )
        ]
        serialized_trees.append(
            _serialize_tree(block_id, True, query_tree, lower_bounds, candidate_cells)
        )
    return pa.concat_tables(serialized_trees)


def _serialize_tree(
    block_id: int,
    is_query: bool,
    tree: CoverTree,
    lower_bounds: np.ndarray,
    cells: np.ndarray,
) -> pa.Table:
    arrays = {**tree._asdict(), "floors": lower_bounds, "cells": cells}
    columns = {
        name: list_column(array.ravel(), np.array([0, array.size]))
        for name, array in arrays.items()
    }
    return pa.table({"block": [block_id], "is_query": [is_query], **columns})


def _search_blocks(batches: Batches, k: int, skip_own_id: bool) -> Batches:
    """Search each block's data tree, which must come first and stays in memory while its query trees are streamed."""
    data_tree, data_block_id = None, None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if not row["is_query"].as_py():
            data_tree = _deserialize_tree(row)
            data_block_id = row["block"].as_py()
        elif row["block"].as_py() == data_block_id:
            search = DualTreeSearch(
                _deserialize_tree(row),
                data_tree,
                k,
                skip_own_id,
                row["floors"].values.to_numpy(),
            )
            yield pa.record_batch(list(search.run()), ["query_id", "vec_id", "score"])


def _deserialize_tree(row: pa.StructScalar) -> CoverTree:
    tree = CoverTree(*(row[name].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(vectors=tree.vectors.reshape(len(tree.ids), -1))
