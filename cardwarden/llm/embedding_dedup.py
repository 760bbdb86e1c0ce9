"""Find near-duplicate embeddings using product quantisation and exact cosine reranking.

Each distinct vector is encoded in its nearest inverted list. Within its label, it probes the
nearest lists and any others that a distance bound cannot prune, so every similar pair is compared
in at least one list. Distances to the encoded members come from lookup tables. A member is
reranked if that distance minus its quantisation error is within the threshold, so quantisation
causes no false negatives either. ``compute_link_recall`` checks a result against brute force.

Lists are searched in tiles of bounded size, regardless of how many near-duplicates they contain,
and each tile emits one row per vector rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from cardwarden.llm.arrays import from_binary, find_local_components, to_binary
from cardwarden.llm.components import merge_components, add_component_min
from cardwarden.llm.corpus import read_table
from cardwarden.llm.quantiser import CODEWORDS, MAX_PAIRS_PER_BATCH, Quantiser
from cardwarden.llm.tasks import (
    Columns,
    PersistFn,
    map_batches,
    map_groups,
    scratch,
    settle,
)
from cardwarden.operators.joins import lookup_join

MIN_COSINE = 0.98

# Minimum number of inverted lists probed per vector.
PROBES = 8

# Quantiser training sample size per list, capped at ``max_sample`` vectors in total.
SAMPLE_PER_LIST = 32
MAX_SAMPLE = 131_072

# Approximate number of queries, and of list members, per tile.
TILE_ROWS = 1024

# Tolerance for rounding error in single-precision lookup table distances.
DISTANCE_MARGIN = 1e-2

IS_VALID_EMBEDDING = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> abs(x) < double('inf'))"""


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    probes: int = PROBES,
    max_sample: int = MAX_SAMPLE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``min_cosine`` in double precision. ``component_id`` is the smallest ``vec_id`` in the
    connected component, and rows with that id are kept. All links are found for any ``probes``.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows
    are linked like any other identical vectors. A null id never identifies a component and is not
    kept. Other columns are ignored, and empty input produces empty output.
    """
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    invalid_rows = rows.filter(f"({IS_VALID_EMBEDDING}) IS NOT TRUE").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    valid_rows = rows.filter(IS_VALID_EMBEDDING)
    with scratch(vectors.sparkSession) as persist:
        distinct = valid_rows.groupBy("label", "embedding").agg(
            expr("count(*) AS copies"), expr("min(vec_id) AS first_id")
        )
        nodes = persist(distinct.withColumn("node", monotonically_increasing_id()))
        result = invalid_rows
        if not nodes.isEmpty():
            quantiser = _fit_quantiser(nodes, max_sample)
            tiles = _probe_index(
                persist(_build_index(nodes, quantiser, probes, min_cosine)),
                tile_rows,
                persist,
            )
            search = partial(_search_tile, quantiser=quantiser, min_cosine=min_cosine)
            links = persist(map_groups(tiles, search, "a long, b long, n long"))
            link_summary = _summarise_links(nodes, links, persist)
            linked = lookup_join(
                valid_rows, link_summary, ["label", "embedding"], "inner"
            )
            result = invalid_rows.unionByName(linked.select(invalid_rows.columns))
        return settle(
            result.withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
        )


def compute_link_recall(
    vectors: DataFrame,
    result: DataFrame,
    min_cosine: float = MIN_COSINE,
    sample_every: int = 50,
) -> float:
    """Return the link recall of ``result`` for the ids divisible by ``sample_every``.

    Each sampled query is compared with all vectors of its label by tiled brute-force search.
    ``result`` has no false positives, so comparing counts is sufficient. Recall is 1 if there are
    no true links.
    """

    def count_links(tile: pa.Table) -> Columns:
        normed = _normalise_embeddings(tile["embedding"])
        is_query = tile["is_query"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        is_similar = normed[is_query] @ normed[~is_query].T >= min_cosine
        return [
            [
                np.count_nonzero(
                    is_similar & np.not_equal.outer(ids[is_query], ids[~is_query])
                )
            ]
        ]

    is_sampled = col("vec_id") % sample_every == 0
    rows = vectors.filter(IS_VALID_EMBEDDING).selectExpr(
        "vec_id", "label", "embedding", "0 AS list"
    )
    with scratch(vectors.sparkSession) as persist:
        tiles = _group_into_tiles(
            rows.filter(is_sampled), rows, col("vec_id"), TILE_ROWS, persist
        )
        true_links = map_groups(tiles, count_links, "n long").agg(F.sum("n")).first()[0]
    found_links = result.filter(is_sampled).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.98."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def _fit_quantiser(nodes: DataFrame, max_sample: int) -> Quantiser:
    """Fit a quantiser with about sqrt(n) lists, where n is the largest label's vector count.

    Training vectors are sampled by hash from those with the same dimension as the largest label.
    """
    groups = nodes.groupBy("label", size("embedding").alias("length")).count()
    dim_stats = groups.groupBy("length").agg(
        expr("max(count) AS largest"), F.sum("count")
    )
    dim, max_group_size, total = dim_stats.orderBy(desc("largest"), "length").first()
    num_lists = max(min(isqrt(max_group_size), max_sample // SAMPLE_PER_LIST), 1)
    sample_size = min(SAMPLE_PER_LIST * max(num_lists, CODEWORDS), max_sample)
    hashed = nodes.filter(size("embedding") == dim).selectExpr(
        "embedding", "xxhash64(embedding) / pow(2, 64) + 0.5D AS draw"
    )
    # Pre-filter to avoid a full sort. Oversampling makes a shortfall very unlikely.
    candidates = hashed.filter(col("draw") <= (1.25 * sample_size + 100) / total)
    sample = candidates.orderBy("draw").limit(sample_size).toArrow()["embedding"]
    return Quantiser.fit(_normalise_embeddings(sample), num_lists)


def _build_index(
    nodes: DataFrame, quantiser: Quantiser, probes: int, min_cosine: float
) -> DataFrame:
    """Add each node's assigned list (``home``), ``codes``, quantisation ``error`` and probe lists.

    ``lists`` holds the ids of the lists to probe, and ``probed`` holds the same set as a bitmask.
    """

    def encode(rows: pa.RecordBatch) -> Columns:
        normed = _normalise_embeddings(rows["embedding"])
        nearest, codes, errors = quantiser.encode(normed, probes)
        probe_mask = quantiser.lists_to_probe(
            normed, nearest, _cosine_to_radius(min_cosine)
        )
        list_ids = list(map(np.flatnonzero, probe_mask))
        bits = np.packbits(probe_mask, axis=1)
        return (
            *rows.columns,
            nearest[:, 0],
            _pack_byte_matrix(codes),
            errors,
            list_ids,
            _pack_byte_matrix(bits),
        )

    def encode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        step = max(MAX_PAIRS_PER_BATCH // len(quantiser.centres), 1)
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                same_dim = batch.filter(dims == dim)
                yield from (
                    encode(same_dim.slice(i, step))
                    for i in range(0, len(same_dim), step)
                )

    rows = nodes.select("node", "label", "embedding", "copies")
    index_fields = (
        "home long, codes binary, error float, lists array<long>, probed binary"
    )
    return map_batches(rows, encode_slices, f"{rows.schema.toDDL()}, {index_fields}")


def _probe_index(index: DataFrame, tile_rows: int, persist: PersistFn) -> GroupedData:
    queries = index.withColumn("list", explode("lists")).drop(
        "codes", "error", "lists", "probed"
    )
    members = index.withColumn("list", col("home")).drop("lists")
    return _group_into_tiles(queries, members, col("node"), tile_rows, persist)


def _group_into_tiles(
    queries: DataFrame,
    members: DataFrame,
    id_col: Column,
    tile_rows: int,
    persist: PersistFn,
) -> GroupedData:
    """Build bounded tiles that pair each query once with each member of its label and ``list``."""
    keys = ["list", "label", "length"]
    rows = queries.withColumn("is_query", lit(True)).unionByName(
        members.withColumn("is_query", lit(False)), allowMissingColumns=True
    )
    rows = rows.withColumns({"length": size("embedding"), "spread": xxhash64(id_col)})
    grids = rows.groupBy(keys).agg(
        expr(f"ceil(count_if(is_query) / {tile_rows}) AS height"),
        expr(f"ceil(count_if(NOT is_query) / {tile_rows}) AS width"),
    )
    with_grid = lookup_join(
        rows, persist(grids.filter("height > 0 AND width > 0")), keys, "inner"
    )
    step = expr("explode(sequence(0, IF(is_query, width, height) - 1))")
    tile = "IF(is_query, pmod(spread, height) * width + step, step * width + pmod(spread, width))"
    tiled = with_grid.withColumn("step", step).withColumn("tile", expr(tile))
    return tiled.drop("spread", "height", "width", "step").groupBy(*keys, "tile")


def _search_tile(tile: pa.Table, quantiser: Quantiser, min_cosine: float) -> Columns:
    """Return each linked node ``a`` with its tile-local component id ``b`` and link count ``n``."""
    normed = _normalise_embeddings(tile["embedding"])
    is_query = tile["is_query"].to_numpy()
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    queries = np.flatnonzero(is_query)
    members = np.flatnonzero(~is_query)

    distances = quantiser.distances(
        normed[queries], tile["list"][0].as_py(), _unpack_byte_matrix(tile["codes"])
    )
    candidates = (
        distances
        <= _cosine_to_radius(min_cosine) + tile["error"].drop_null().to_numpy()
    )

    # Count a pair only once if it is also compared in reverse, in the query's own list.
    probe_mask = np.unpackbits(_unpack_byte_matrix(tile["probed"]), axis=1).view(bool)
    has_reverse_pair = probe_mask.T[tile["home"].to_numpy()[queries]]
    candidates &= ~has_reverse_pair | np.less.outer(nodes[queries], nodes[members])

    query_mask = candidates.any(axis=1)
    member_mask = candidates.any(axis=0)
    queries = queries[query_mask]
    members = members[member_mask]
    i, j = np.nonzero(
        candidates[query_mask][:, member_mask]
        & (normed[queries] @ normed[members].T >= min_cosine)
    )
    a, b = queries[i], members[j]
    linked, roots = find_local_components(nodes[a], nodes[b])
    endpoints = linked.searchsorted(nodes[np.concatenate([a, b])])
    return (
        linked,
        roots,
        np.bincount(endpoints, copies[np.concatenate([b, a])]).astype(np.int64),
    )


def _summarise_links(
    nodes: DataFrame, links: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return ``n_links`` (including exact duplicates) and ``component_id`` per distinct vector."""
    singletons = nodes.selectExpr("node", "first_id", "node AS component")
    components = add_component_min(
        persist(merge_components(singletons, links)), "first_id"
    )
    link_counts = links.groupBy(expr("a AS node")).agg(expr("sum(n) AS n"))
    return nodes.join(components.join(link_counts, "node", "left"), "node").selectExpr(
        "label",
        "embedding",
        "copies - 1 + coalesce(n, 0) AS n_links",
        "lowest AS component_id",
    )


def _cosine_to_radius(min_cosine: float) -> float:
    """Return an upper bound on the Euclidean distance between linked unit vectors."""
    return sqrt(2 - 2 * min_cosine) + DISTANCE_MARGIN


def _pack_byte_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a byte matrix into one binary value."""
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unpack a binary column into a byte matrix with one row per non-null value."""
    rows = column.drop_null().combine_chunks()
    return from_binary(rows)[0].reshape(len(rows), -1)


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _normalise_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise same-dimension vectors in float64, rescaling first to avoid overflow."""
    vectors = _lists_to_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
