"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Multiplying the document-by-shingle matrix by its transpose gives the overlap of every pair.
Only the blocks of the product that can affect the result are computed:

1. A row is pruned if its total overlap with all other rows is below the minimum overlap required
   for a single match. Rows with identical shingle sets are deduplicated into one node.
2. Prefix filtering: with shingles ordered from rare to frequent, two similar rows must share a
   prefix shingle (Bayardo, Ma and Srikant, 2007), and the position of the first shared shingle
   bounds the size of the match (Xiao et al., 2008). Boilerplate and frequent phrases sort last, so
   they rarely generate candidates.
3. Rows are grouped into bounded-size blocks around pivots that share a prefix shingle with them.
   Diagonal blocks are multiplied first, which connects a near-duplicate cluster in linear time.
4. Any other block pair is multiplied if it has rows that share a prefix shingle, pass the size
   bounds and are not yet connected. The result is exact, since every skipped pair either fails a
   bound or is already connected.

``count_links`` also multiplies already connected blocks, so that it can count and score every link.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from cardwarden.llm.arrays import find_local_components, find_run_offsets
from cardwarden.llm.components import merge_components, add_component_min
from cardwarden.llm.corpus import document_id, filter_documents, read_table, text_bytes
from cardwarden.llm.incidence import (
    count_pairwise_overlaps,
    count_shared_shingles,
    hash_shingles,
)
from cardwarden.llm.tasks import (
    Columns,
    PersistFn,
    map_groups,
    map_texts,
    scratch,
    settle,
)
from cardwarden.operators.joins import lookup_join

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

# Approximate block size limits, in rows and in matrix entries; whichever is reached first applies.
BLOCK_ROWS = 512
BLOCK_ENTRIES = 500_000


def find_near_copies(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and
    ``text_sha256``.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A document's shingles are
    its distinct n-grams of ``words`` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``min_percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the component, and that row is marked ``kept``.

    A null or blank text has no shingles or links and is always kept. Null ids sort last. Duplicate
    rows are linked like any other exact duplicates, and at most one of them is kept. Other columns
    are ignored, and empty input returns an empty result.
    """
    with scratch(docs.sparkSession) as persist:
        shingle_sets, matrix, prefixes = _build_index(docs, words, min_percent, persist)
        nodes = matrix.selectExpr("node", "node AS component")

        diagonal_blocks = _build_diagonal_blocks(prefixes, block_rows, persist)
        nodes = persist(
            merge_components(
                nodes, persist(_multiply(diagonal_blocks, matrix, min_percent))
            )
        )
        cross_entries = persist(
            _find_cross_component_entries(prefixes.join(nodes, "node"))
        )
        if not cross_entries.isEmpty():
            cross_blocks = _build_cross_component_blocks(
                cross_entries, block_rows, persist
            )
            nodes = merge_components(
                nodes, persist(_multiply(cross_blocks, matrix, min_percent))
            )

        component_mins = add_component_min(
            persist(matrix.drop("shingles").join(nodes, "node")), "first"
        )
        return settle(
            lookup_join(
                shingle_sets, component_mins.select("digest", "lowest"), "digest"
            ).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(lowest.doc_id, doc_id) AS component_id",
                "coalesce(lowest.row_key = row_key, true) AS kept",
                "text_sha256",
            )
        )


def count_links(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Count each document's near duplicates and find its nearest neighbour.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``n_links``, ``closest_id`` and
    ``jaccard``.

    Rows are linked as in ``find_near_copies``, and ``n_links`` is the number of other rows linked
    directly. ``closest_id`` is the linked row with the highest ``jaccard``, excluding identical
    shingle sets; ties go to the smallest id, nulls last. Both are null if there is no such row.

    Exact duplicates cost no more than one row, but the work on a cluster of distinct near
    duplicates is quadratic in its size, although task size stays bounded. A null or blank text has
    no links, and duplicate rows are linked like any other exact duplicates. Other columns are
    ignored, and empty input returns an empty result.
    """
    with scratch(docs.sparkSession) as persist:
        shingle_sets, matrix, prefixes = _build_index(docs, words, min_percent, persist)
        singleton_entries = prefixes.selectExpr("*", "node AS component", "-1L AS main")
        nodes = matrix.selectExpr("node", "shingles", "copies", "first.doc_id")
        members = lookup_join(
            _build_cross_component_blocks(singleton_entries, block_rows, persist),
            nodes,
            "node",
            "inner",
        )
        block_stats = map_groups(
            members.groupBy("low", "high"),
            partial(_aggregate_block_links, percent=min_percent),
            "node long, n long, id long, jaccard double",
        )
        node_stats = block_stats.groupBy("node").agg(
            expr("sum(n) AS n"),
            expr("min(struct(-jaccard, id IS NULL, id, jaccard)) AS best"),
        )
        digest_stats = persist(
            matrix.select("digest", "node", "copies").join(node_stats, "node", "left")
        )
        return settle(
            lookup_join(shingle_sets, digest_stats, "digest").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(copies - 1, 0) + coalesce(n, 0) AS n_links",
                "best.id AS closest_id",
                "best.jaccard",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return the rows that ``find_near_copies`` marks as kept, with all their columns."""
    return filter_documents(docs, find_near_copies(docs, words, min_percent))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all documents transitively at 80% Jaccard similarity of their five-word shingles."""
    components = find_near_copies(read_table(spark, folder))
    return components.select("doc_id", "n_shingles", "component_id")


def _build_index(
    docs: DataFrame, words: int, percent: int, persist: PersistFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the shingle sets of all rows, the candidate matrix and its filtered prefix entries."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the threshold lies between 1 and 100 percent"
        )
    shingle_sets = persist(_build_shingle_sets(docs, words, percent, persist))
    matrix = persist(_deduplicate_sets(shingle_sets))
    return (
        shingle_sets,
        matrix,
        persist(
            _filter_candidate_entries(persist(_build_prefix_entries(matrix, percent)))
        ),
    )


def _build_shingle_sets(
    docs: DataFrame, words: int, percent: int, persist: PersistFn
) -> DataFrame:
    """Compute the ``size`` and ``digest`` of each row's shingle set.

    ``shingles`` is populated only for candidate rows, and only once per distinct set in a batch.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        seen_digests, records = set(), []
        for text, n_shared in zip(
            batch["text"].to_pylist(), batch["shared"].to_pylist()
        ):
            shingles = hash_shingles(text, words)
            digest = sha256(shingles).digest()[:16]
            is_new_candidate = (
                0 < percent * len(shingles) <= 100 * (n_shared or 0)
                and digest not in seen_digests
            )
            seen_digests.add(digest)
            records.append(
                (
                    sha256(text).hexdigest(),
                    len(shingles),
                    digest,
                    shingles if is_new_candidate else None,
                )
            )
        return batch["doc_id"], *zip(*records)

    rows = docs.select(document_id(), text_bytes()).withColumn(
        "key", xxhash64("doc_id", "text")
    )
    schema = "doc_id long, text_sha256 string, size long, digest binary, shingles array<long>"
    shingle_sets = map_texts(
        lookup_join(rows, persist(count_shared_shingles(rows, words)), "key"),
        shingle_batch,
        schema,
    )
    return shingle_sets.withColumn("row_key", monotonically_increasing_id())


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one ``node`` per candidate set, with its ``copies`` count and ``first`` row."""
    distinct_sets = shingle_sets.groupBy("digest").agg(
        expr("count(*) AS copies"),
        expr(
            "min(struct(doc_id IS NULL AS is_null, doc_id, text_sha256, row_key)) AS first"
        ),
        expr("any_value(shingles) IGNORE NULLS AS shingles"),
    )
    return distinct_sets.filter("shingles IS NOT NULL").withColumn(
        "node", monotonically_increasing_id()
    )


def _build_prefix_entries(matrix: DataFrame, percent: int) -> DataFrame:
    """Return each node's prefix entries, limited to shingles that occur in more than one node.

    ``rest`` counts an entry and those after it, which bounds the overlap of a pair whose first
    shared shingle is that entry. ``reach`` is the resulting maximum size of a matching set.
    """
    entries = matrix.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS col"
    )
    frequencies = entries.groupBy("col").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "col")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = lookup_join(entries, frequencies, "col", "inner").withColumns(
        {
            "rest": row_number().over(frequency_window),
            "shared": count("*").over(unbounded_window),
        }
    )
    return ranked.filter(f"100L * rest >= {percent} * size").selectExpr(
        "node",
        "col",
        "size",
        f"{100 + percent}L * rest div {percent} - size AS reach",
        "1 - shared / size AS oddness",
    )


def _filter_candidate_entries(prefixes: DataFrame) -> DataFrame:
    """Keep the prefix entries that have a candidate match in the same matrix column.

    A column's ``pivot`` is its node with the highest fraction of shared shingles.
    """
    column_stats = prefixes.groupBy("col").agg(
        expr("count(*) AS rows"),
        expr("min(size) AS smallest"),
        expr("min(struct(oddness, node)) AS pivot"),
    )
    candidates = lookup_join(
        prefixes, column_stats.filter("rows > 1"), "col", "inner"
    ).filter("reach >= smallest")
    return candidates.select("node", "col", "size", "reach", "pivot")


def _build_diagonal_blocks(
    prefixes: DataFrame, block_rows: int, persist: PersistFn
) -> DataFrame:
    """Group nodes into blocks by their best pivot, and add the pivot to each of its blocks."""
    node_pivots = prefixes.groupBy("node", "size").agg(expr("min(pivot).node AS home"))
    blocks = _assign_blocks(persist(node_pivots), block_rows)
    members = blocks.selectExpr(
        "block", "explode(array(node, home)) AS node"
    ).distinct()
    return members.selectExpr(
        "block AS low", "block AS high", "block", "node", "node AS component"
    )


def _find_cross_component_entries(prefixes: DataFrame) -> DataFrame:
    """Return entries in columns that span multiple components, with the largest as ``main``."""
    component_sizes = prefixes.groupBy("col", "component").count()
    column_stats = component_sizes.groupBy("col").agg(
        expr("count(*) AS components"),
        expr("max(struct(count, component)).component AS main"),
    )
    return lookup_join(
        prefixes,
        column_stats.filter("components > 1").drop("components"),
        "col",
        "inner",
    )


def _build_cross_component_blocks(
    entries: DataFrame, block_rows: int, persist: PersistFn
) -> DataFrame:
    """Return the nodes of each block pair that may contain a link between different components.

    Blocks of a column's main component are never paired with each other, so the cost of a large
    near-duplicate cluster is driven by the candidates outside it.
    """
    blocking_key_expr = "xxhash64(min(pivot).node, IF(bool_or(component = main), component, NULL)) AS home"
    keyed_nodes = entries.groupBy("node", "size", "component").agg(
        expr(blocking_key_expr)
    )
    blocks = persist(
        _assign_blocks(keyed_nodes, block_rows).select("block", "node", "component")
    )
    block_stats = persist(
        entries.join(blocks.drop("component"), "node")
        .groupBy("col", "block")
        .agg(
            expr("min(size) AS size"),
            expr("max(reach) AS reach"),
            expr("IF(min(component) = max(component), min(component), NULL) AS sole"),
            expr("bool_or(component <> main) AS has_strays"),
        )
    )
    non_main_blocks = block_stats.filter("has_strays").selectExpr(
        "col", "struct(*) AS x"
    )
    block_pairs = (
        lookup_join(
            block_stats.selectExpr("col", "struct(*) AS y"),
            non_main_blocks,
            "col",
            "inner",
        )
        .filter(
            "x.size <= y.reach AND y.size <= x.reach AND (x.sole = y.sole) IS NOT TRUE"
        )
        .selectExpr(
            "least(x.block, y.block) AS low", "greatest(x.block, y.block) AS high"
        )
        .distinct()
    )
    exploded_pairs = block_pairs.selectExpr(
        "low", "high", "explode(array_distinct(array(low, high))) AS block"
    )
    return lookup_join(exploded_pairs, blocks, "block", "inner")


def _assign_blocks(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each ``home`` group into enough blocks for its row and entry counts."""
    block_count_expr = (
        f"ceil(greatest(count(*) / {block_rows}, sum(size) / {BLOCK_ENTRIES})) AS parts"
    )
    with_block_counts = lookup_join(
        nodes, nodes.groupBy("home").agg(expr(block_count_expr)), "home", "inner"
    )
    return with_block_counts.withColumn(
        "block", expr("xxhash64(home, pmod(xxhash64(node), parts))")
    )


def _multiply(members: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Multiply each block pair ``(low, high)`` and return links ``(a, b)`` between components."""
    rows = lookup_join(members, matrix.select("node", "shingles"), "node", "inner")
    link_blocks = partial(_link_blocks, percent=percent)
    return map_groups(rows.groupBy("low", "high"), link_blocks, "a long, b long")


def _link_blocks(rows: pa.Table, percent: int) -> Columns:
    src, dst, _ = _find_similar_pairs(rows, percent)
    components = rows["component"].to_numpy()
    return find_local_components(components[src], components[dst])


def _aggregate_block_links(rows: pa.Table, percent: int) -> Columns:
    """Return each linked node, its link count, and its nearest neighbour's id and similarity."""
    rows = rows.sort_by("doc_id")
    src, dst, jaccard = _find_similar_pairs(rows, percent)
    if rows["low"][0] != rows["high"][0]:
        src, dst, jaccard = (
            np.concatenate([src, dst]),
            np.concatenate([dst, src]),
            np.tile(jaccard, 2),
        )
    order = np.lexsort([dst, -jaccard, src])
    best_indices = order[find_run_offsets(src[order])[:-1]]
    return (
        rows["node"].to_numpy()[src[best_indices]],
        np.bincount(src, rows["copies"].to_numpy()[dst])[src[best_indices]].astype(
            np.int64
        ),
        rows["doc_id"].combine_chunks().take(dst[best_indices]),
        jaccard[best_indices],
    )


def _find_similar_pairs(
    rows: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the similarity of each cross-component link in a block pair."""
    shingles = rows["shingles"].combine_chunks()
    components = rows["component"].to_numpy()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    blocks = rows["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("low", "high")
    )

    # Length filter: the two set sizes imply a minimum overlap, which cannot exceed the smaller set.
    min_overlaps = -(
        -percent * np.add.outer(sizes[left], sizes[right]) // (100 + percent)
    )
    is_candidate = np.minimum.outer(sizes[left], sizes[right]) >= min_overlaps
    is_candidate &= np.not_equal.outer(components[left], components[right])
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    min_overlaps = min_overlaps[left_mask][:, right_mask]

    overlaps = count_pairwise_overlaps(shingles.take(left), shingles.take(right))
    i, j = np.nonzero(
        (overlaps >= min_overlaps) & is_candidate[left_mask][:, right_mask]
    )
    src, dst = left[i], right[j]
    return src, dst, overlaps[i, j] / (sizes[src] + sizes[dst] - overlaps[i, j])
