"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

Split the shorter string of a pair into blocks. Two edits can be confined to two blocks, so the
text before, between and after those blocks appears unchanged in the longer string: as its prefix,
its suffix, and a middle segment shifted by at most one position. Only strings that share such a
signature, covering two thirds of their length, are compared, and no pair is missed.

A signature can be very frequent, for example one given name after many surnames. Those strings
are matched on deletion signatures instead (every variant with up to two characters deleted),
which only similar strings share.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame

from cardwarden.operators.joins import lookup_join
from cardwarden.storage.scratch import materialize

MAX_EDITS = 2
NUM_BLOCKS = 6

# A signature shared by more strings than this is not selective enough to use as a join key.
CROWD = 32


def find_similar_pairs(texts: DataFrame, group_col: str, text: str) -> DataFrame:
    """Return unique pairs of different strings in the same group within edit distance 2.

    ``texts`` must be distinct on ``group_col`` and ``text``. The result contains ``group_col``,
    ``text_a``, ``text_b`` and their edit ``distance`` in code points.
    """
    scored_pairs = candidate_pairs(texts, group_col, text).selectExpr(
        "*", f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance"
    )
    return scored_pairs.filter("distance >= 0").distinct()


def candidate_pairs(texts: DataFrame, group_col: str, text: str) -> DataFrame:
    """Generate candidate pairs for ``find_similar_pairs``. The result may contain duplicates."""
    block_pairs = list(combinations(range(NUM_BLOCKS), 2))
    base_layouts = {(first, second, 0, 0) for first, second in block_pairs}
    edit_layouts = {
        (
            first,
            second,
            first_delta + second_delta,
            first_delta if second > first + 1 else 0,
        )
        for (first, second), first_delta, second_delta in product(
            block_pairs, (-1, 0, 1), (-1, 0, 1)
        )
        if first_delta + second_delta >= 0
    }
    join_keys, texts = [group_col, "signature"], _repartition_texts(
        texts.select(group_col, text).toDF(group_col, "text")
    )
    shorter, longer = (
        _block_signatures(texts, group_col, "text", layouts)
        for layouts in (base_layouts, edit_layouts)
    )
    hot_signatures = materialize(
        longer.groupBy(join_keys).count().filter(f"count > {CROWD}")
    )
    fallback_texts = (
        lookup_join(longer, hot_signatures, join_keys, "left_semi")
        .drop("signature")
        .distinct()
    )
    deletion_signatures = _deletion_signatures(
        _repartition_texts(materialize(fallback_texts))
    )
    block_matches = _join_on_signature(
        lookup_join(shorter, hot_signatures, join_keys, "left_anti"), longer, join_keys
    )
    return block_matches.unionByName(
        _join_on_signature(deletion_signatures, deletion_signatures, join_keys)
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition before generating signatures, as the planner's estimates miss the fan-out."""
    return texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, *texts.columns
    )


def _join_on_signature(
    shorter: DataFrame, longer: DataFrame, join_keys: list[str]
) -> DataFrame:
    right_df = longer.withColumnRenamed("text", "text_b").hint("merge")
    pairs = shorter.withColumnRenamed("text", "text_a").join(right_df, join_keys)
    is_ordered = "(length(text_a), text_a) < (length(text_b), text_b)"
    return pairs.filter(is_ordered).drop("signature")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each variant with up to two characters deleted. Deleting past the end is a no-op."""
    variant_sql = """concat(
        left(text, first), substr(text, first + 2, second - first - 1), substr(text, second + 2))"""
    return (
        texts.selectExpr("*", "explode(sequence(0, length(text))) AS first")
        .selectExpr(
            "*",
            "explode(sequence(least(first + 1, length(text)), length(text))) AS second",
        )
        .selectExpr(*texts.columns, f"xxhash64({variant_sql}) AS signature")
    )


def _block_signatures(
    texts: DataFrame, group_col: str, text: str, layouts: set[tuple[int, int, int, int]]
) -> DataFrame:
    """Generate one signature per string and layout.

    A layout holds the indexes of the two edited blocks, the net increase in length, and the shift
    of the segment between the blocks.
    """
    layouts_sql = ", ".join(f"struct{layout}" for layout in sorted(layouts))
    exploded = texts.selectExpr(
        group_col,
        text,
        f"length({text}) AS size",
        f"inline(array({layouts_sql})) AS (block_a, block_b, growth, shift)",
    )

    def block_start_sql(block: str) -> str:
        return f"int((size - growth) * ({block}) div {NUM_BLOCKS})"

    prefix = f"left({text}, {block_start_sql('block_a')})"
    middle_length = f"{block_start_sql('block_b')} - {block_start_sql('block_a + 1')}"
    middle = (
        f"substr({text}, {block_start_sql('block_a + 1')} + shift + 1, {middle_length})"
    )
    suffix = f"substr({text}, {block_start_sql('block_b + 1')} + growth + 1)"
    signature = (
        f"xxhash64(size - growth, block_a, block_b, {prefix}, {middle}, {suffix})"
    )
    return exploded.filter("size >= growth").selectExpr(
        group_col, text, f"{signature} AS signature"
    )
