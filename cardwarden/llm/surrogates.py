"""Pseudonymise personal data with keyed surrogates of the same kind, gender, script and format.

Across the whole corpus, each entity maps to the same surrogate, no two entities share one, and no
surrogate collides with a real value. Texts therefore stay readable and entities stay
distinguishable. Only documents that contain personal data are materialized and shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    struct,
)

from cardwarden.llm.corpus import read_table, valid_text
from cardwarden.llm.personal_data import (
    PREFILTER_PATTERNS,
    find_mentions,
    invent,
    format_surrogate,
)
from cardwarden.llm.tasks import (
    Columns,
    PersistFn,
    map_batches,
    scratch,
    settle,
    make_struct_udf,
)
from cardwarden.operators.joins import lookup_join, union_all

SECRET_CONFIG_KEY = "spark.cardwarden.surrogateSecret"
INSECURE_DEFAULT_SECRET = "for trials only"

# Entities whose candidates were all rejected retry with the next range of attempts.
ATTEMPT_BOUNDARIES = (0, 1, 4, 12, 32, 48, 64, 128)

MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, value: string, gender: string>>"
)
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
ENTITY_KEY_COLUMNS = ["kind", "value"]


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return ``spark.cardwarden.surrogateSecret``, or warn and fall back to an insecure default."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, INSECURE_DEFAULT_SECRET)
    if secret == INSECURE_DEFAULT_SECRET:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SECRET_CONFIG_KEY,
        )
    return secret.encode()


def replace_personal_data(
    docs: DataFrame, secret: bytes, spans_column: str | None = "surrogates"
) -> DataFrame:
    """Replace the personal data in ``text`` with surrogates, keeping all rows and columns.

    Covers names, e-mail addresses, phone, card, bank account, passport and national id numbers,
    IP addresses, access secrets and private keys. ``spans_column`` holds the ``kind``, ``start``
    and ``end`` of each surrogate in the new text, and overwrites any input column of that name.
    The original values are not returned.

    Null texts, empty texts and texts without personal data are unchanged. No id column is required.
    Duplicate rows are kept and rewritten identically. Empty input produces empty output.
    """
    spark = docs.sparkSession
    detect_udf = make_struct_udf(spark, _detect_mentions, f"mentions {MENTIONS_SCHEMA}")
    # The generator blocks filter pushdown, which would rerun detection in a second Python worker.
    detected = docs.select(
        struct("*").alias("row"), inline(array(detect_udf(valid_text())))
    )

    def update_row(text: Column, spans: Column) -> Column:
        row = col("row").withField("text", text)
        return (row.withField(spans_column, spans) if spans_column else row).alias(
            "row"
        )

    with scratch(spark) as persist:
        pii_docs = detected.filter("mentions IS NOT NULL")
        pii_docs = persist(
            pii_docs.withColumn("row_key", monotonically_increasing_id())
        )
        mentions = pii_docs.select("row_key", inline("mentions"))
        edits = (
            lookup_join(
                mentions,
                choose_surrogates(mentions, secret, persist),
                ENTITY_KEY_COLUMNS,
                "inner",
            )
            .groupBy("row_key")
            .agg(
                expr(
                    "array_sort(collect_list(struct(start, end, kind, surrogate))) AS edits"
                )
            )
        )
        rewrite_udf = make_struct_udf(
            spark, _rewrite_texts, f"text string, spans {SPANS_SCHEMA}"
        )
        rewritten = rewrite_udf(
            expr("struct(make_valid_utf8(row.text) AS text, edits)")
        )
        changed = settle(
            pii_docs.join(edits, "row_key").select(
                update_row(rewritten.text, rewritten.spans)
            )
        )
    unchanged = detected.filter("mentions IS NULL").select(
        update_row(col("row.text"), array().cast(SPANS_SCHEMA))
    )
    return unchanged.union(changed).select("row.*")


def choose_surrogates(
    mentions: DataFrame, secret: bytes, persist: PersistFn = settle
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value`` in ``mentions``.

    Keyed candidates are generated for each entity and rejected if they match a real value or an
    assigned surrogate. When candidates collide, the lowest ``(attempt, value)`` takes precedence.
    """
    entities = persist(
        mentions.groupBy(ENTITY_KEY_COLUMNS).agg(F.min("gender").alias("gender"))
    )
    pending = entities
    reserved = [entities.selectExpr("kind", "value AS surrogate")]
    assignments = []
    for start, end in pairwise(ATTEMPT_BOUNDARIES):
        generate = partial(
            _generate_candidates, secret=secret, attempts=range(start, end)
        )
        schema = "kind string, value string, attempt int, surrogate string"
        candidates = map_batches(
            pending.select(*ENTITY_KEY_COLUMNS, "gender"), generate, schema
        )
        available = (
            candidates.groupBy("kind", "surrogate")
            .agg(expr("min(struct(attempt, value)) AS claim"))
            .join(union_all(reserved), ["kind", "surrogate"], "left_anti")
        )
        earliest_candidate = expr("min_by(surrogate, claim.attempt) AS surrogate")
        assignments.append(
            persist(available.groupBy("kind", "claim.value").agg(earliest_candidate))
        )
        reserved.append(assignments[-1].drop("value"))
        pending = persist(
            pending.join(assignments[-1], ENTITY_KEY_COLUMNS, "left_anti")
        )
        if pending.isEmpty():
            return union_all(assignments)
    raise RuntimeError(
        f"no free surrogate is left for some entities of kind {pending.first().kind}"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text with its surrogate spans and their count."""
    docs = read_table(spark, folder).select("doc_id", "text")
    pseudonymised = replace_personal_data(docs, get_surrogate_secret(spark))
    return pseudonymised.withColumn("n_surrogates", size("surrogates").cast("long"))


def _detect_mentions(texts: pa.Array) -> Columns:
    """Return each text's mentions, or null. A fast prefilter picks the texts and kinds to scan."""
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(PREFILTER_PATTERNS.values()))
    )
    candidate_texts = texts.take(candidate_indices)
    match_masks = [
        pc.match_substring_regex(candidate_texts, pattern).to_pylist()
        for pattern in PREFILTER_PATTERNS.values()
    ]
    mentions = [None] * len(texts)
    for index, text, *matches in zip(candidate_indices, candidate_texts, *match_masks):
        matched_kinds = [
            kind for kind, is_match in zip(PREFILTER_PATTERNS, matches) if is_match
        ]
        mentions[index] = find_mentions(text.as_py(), matched_kinds) or None
    return [mentions]


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], secret: bytes, attempts: range
) -> Iterator[Columns]:
    for batch in batches:
        entities = list(zip(*batch.to_pydict().values()))
        for attempt in attempts:
            surrogates = [invent(secret, *entity, attempt) for entity in entities]
            yield batch["kind"], batch["value"], [attempt] * len(batch), surrogates


def _rewrite_texts(rows: pa.StructArray) -> Columns:
    return zip(*(_apply_edits(**row.as_py()) for row in rows))


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = format_surrogate(kind, text[start:end], surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
