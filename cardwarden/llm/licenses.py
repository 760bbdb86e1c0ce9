"""Licence detection for a file tree, using only built-in DataFrame functions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors
over word unigrams and bigrams. A file with no notice of its own inherits from the licence file in
the nearest enclosing directory.

IDF is computed over the licences rather than the scanned files. Terms used by fewer licences weigh
more, out-of-vocabulary terms weigh most, and each file's match is independent of the other files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, pairwise
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    inline,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    unhex,
    when,
)

from cardwarden.llm.corpus import document_id
from cardwarden.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from cardwarden.llm.tasks import scratch, settle
from cardwarden.operators.joins import lookup_join

MIN_COSINE = 0.6

# SPDX value reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(\w+-)?((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)?|\.lesser|\.lib)?"
    r"(\.(txt|md|rst))?$"
)

# Split text on newlines, on lines with no words (e.g. a bare comment marker), and on blank lines.
PASSAGE_BREAK_PATTERNS = (r"\n", r"\n[^\p{L}\p{N}\n]*+\n", r"\n[ \t\r]*+\n")

# Split passages on sentence boundaries (but not inside "v. 2") and on banner separators.
SENTENCE_BREAK_PATTERN = r"[.!?](?<!\b[vV]\.)\s|[|•·]|\s[-–—]++\s"

WORD_PATTERN = r"\d++(?:\.\d++)?|\p{L}++"

# The granted licence follows this word, regardless of how the notice starts.
GRANT_WORD = "under"

# Maximum length of an inline span, as a multiple of its template's length. Longer spans contain
# too many unrelated words to match.
SPAN_LENGTH_FACTOR = 3


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    legal_words: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the licence of each file.

    Returns one row per input row with ``doc_id``, ``path``, ``license``, ``cosine`` and
    ``inherited_from``.

    Any line, paragraph or comment block in ``text`` that contains one of the ``legal_words`` is a
    candidate notice, as is the full text of a licence file. The notice most similar to a template
    determines the licence if it reaches ``min_cosine``; ties are broken by licence name. If no
    notice matches, matching falls back to subpassages: sentences, banner fields, and inline spans
    that start and end like a template.

    A file with no match inherits from the nearest licence file along its ``path``, which is
    reported in ``inherited_from``. An unrecognised licence file propagates ``NOASSERTION`` instead
    of an ancestor's licence. With no match and no licence file, the last three columns are null.

    Null and empty texts have no notices, and files with a null path inherit nothing. Null ids and
    duplicate rows are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    flagged_files = files.select(
        document_id(), "path", "text", is_license_file.alias("is_license_file")
    )
    with scratch(files.sparkSession) as persist:
        file_notices = persist(
            flagged_files.withColumn("notices", _extract_notices(legal_words))
            .withColumn("row_key", monotonically_increasing_id())
            .drop("text")
        )
        passages = file_notices.select("row_key", explode("notices").alias("text"))
        notices = _add_subpassages(passages, templates, legal_words)
        notices = notices.withColumn("notice", unhex(sha2("text", 256)))
        template_vectors = persist(
            _build_template_vectors(files.sparkSession, templates)
        )
        notice_texts = notices.select("notice", "text")
        matches = persist(
            _match_notices(notice_texts, template_vectors, len(templates), min_cosine)
        )
        matched_notices = lookup_join(notices.drop("text"), matches, "notice", "inner")
        sortable_match = col("match").withField("is_part", col("is_part"))
        matches_by_file = matched_notices.withColumn("match", sortable_match).groupBy(
            "row_key"
        )
        unrecognised_match = _build_match_struct(
            lit(UNRECOGNISED), lit(None).cast("double")
        )
        file_licenses = persist(
            file_notices.join(
                matches_by_file.agg(F.min("match").alias("match")), "row_key", "left"
            ).select(
                "doc_id",
                "path",
                "is_license_file",
                _split_directory_path(col("path")).alias("directory"),
                coalesce(
                    "match", when(col("is_license_file"), unrecognised_match)
                ).alias("own"),
            )
        )
        return settle(
            lookup_join(
                file_licenses, _resolve_inherited_licenses(file_licenses), "directory"
            ).selectExpr(
                "doc_id",
                "path",
                "coalesce(own, above.own).license AS license",
                "coalesce(own, above.own).cosine AS cosine",
                "IF(own IS NULL, above.path, NULL) AS inherited_from",
            )
        )


def _has_license_keyword(passage: Column, legal_words: Sequence[str]) -> Column:
    lowercased = array(lower(passage))
    return exists(lowercased, lambda text: reduce(or_, map(text.contains, legal_words)))


def _filter_license_passages(passages: Column, legal_words: Sequence[str]) -> Column:
    return array_distinct(
        F.filter(passages, lambda passage: _has_license_keyword(passage, legal_words))
    )


def _extract_notices(legal_words: Sequence[str]) -> Column:
    text = col("text")
    full_text = array(when(col("is_license_file"), text))
    passages = concat(
        full_text, *(split(text, pattern) for pattern in PASSAGE_BREAK_PATTERNS)
    )
    return when(
        _has_license_keyword(text, legal_words),
        _filter_license_passages(passages, legal_words),
    )


def _add_subpassages(
    passages: DataFrame,
    templates: Mapping[str, Sequence[str]],
    legal_words: Sequence[str],
) -> DataFrame:
    """Return each passage plus its candidate sentences and spans, which are flagged ``is_part``."""
    sentences = split("text", SENTENCE_BREAK_PATTERN)
    spans = regexp_extract_all("text", lit(_build_span_pattern(templates)), 1)
    candidates = _filter_license_passages(
        concat(array("text"), sentences, spans), legal_words
    )
    exploded = passages.select("row_key", posexplode(candidates).alias("place", "text"))
    return exploded.selectExpr("row_key", "text", "place > 0 AS is_part")


def _build_span_pattern(templates: Mapping[str, Sequence[str]]) -> str:
    """Build a regex that captures spans from a template's start bigram to the next end bigram.

    Spans may overlap. Spans preceded by an article are skipped, as they only mention a licence.
    """

    def bigram_to_regex(bigram: Sequence[str]) -> str:
        return r"[^\p{L}\d]*+".join(map(re.escape, bigram)).replace(
            "license", "licen[cs]e"
        )

    ends_by_start = defaultdict(set)
    max_lengths = defaultdict(int)
    for text in chain.from_iterable(templates.values()):
        normalised = text.lower().replace("licence", "license")
        words = re.findall(WORD_PATTERN.replace(r"\p{L}", r"[^\W\d_]"), normalised)
        grant_bigrams = [
            bigram for bigram in pairwise(words) if bigram[0] == GRANT_WORD
        ]
        for start in map(bigram_to_regex, [words[:2], *grant_bigrams]):
            ends_by_start[start].add(bigram_to_regex(words[-2:]))
            max_lengths[start] = max(max_lengths[start], SPAN_LENGTH_FACTOR * len(text))
    alternatives = "|".join(
        f"(?={start}).{{0,{max_lengths[start]}}}?(?:{'|'.join(sorted(ends))})"
        for start, ends in ends_by_start.items()
    )
    return rf"(?isu)(?<!\p{{L}})(?<!\bthe\s|\ban\s|\ba\s)(?=({alternatives})(?!\p{{L}}|\.?\d))"


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the sublinear ``tf`` of each ``term`` in ``text``, grouped by the other columns."""
    key_columns = [column for column in texts.columns if column != "text"]
    normalised = replace(lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(normalised, lit(WORD_PATTERN), 0)
    bigrams_expr = (
        "transform(words, (word, place) -> concat(word, ' ', get(words, place + 1)))"
    )
    terms = texts.select(*key_columns, words.alias("words")).selectExpr(
        *key_columns, f"explode(concat(words, array_compact({bigrams_expr}))) AS term"
    )
    return terms.groupBy(*key_columns, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the templates' L2-normalised TF-IDF vectors, one row per term with its ``idf``."""
    template_structs = [
        struct(
            lit(name).alias("license"),
            lit(index).alias("form"),
            lit(text).alias("text"),
        )
        for name, texts in templates.items()
        for index, text in enumerate(texts)
    ]
    terms = _compute_term_frequencies(
        spark.range(1).coalesce(1).select(inline(array(template_structs)))
    )
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    with_idf = terms.withColumn(
        "idf", 1 + ln((1 + len(templates)) / (1 + doc_frequency))
    )
    return with_idf.withColumn("weight", _normalise_weight("license", "form")).drop(
        "tf"
    )


def _match_notices(
    notices: DataFrame, template_vectors: DataFrame, n_licenses: int, min_cosine: float
) -> DataFrame:
    """Return the best template ``match`` for each distinct notice that reaches ``min_cosine``.

    The templates already fit in driver memory, which bounds the size of the broadcast.
    """
    terms = _compute_term_frequencies(notices.dropDuplicates(["notice"]))
    with_idf = terms.join(
        broadcast(template_vectors.select("term", "idf").distinct()), "term", "left"
    )
    notice_vectors = with_idf.fillna({"idf": 1 + log(1 + n_licenses)}).select(
        "notice", "term", _normalise_weight("notice").alias("own_weight")
    )
    similarities = (
        notice_vectors.join(broadcast(template_vectors), "term")
        .groupBy("notice", "license", "form")
        .agg(expr("round(sum(own_weight * weight), 6) AS cosine"))
        .filter(col("cosine") >= min_cosine)
    )
    match = _build_match_struct(col("license"), col("cosine"))
    return similarities.groupBy("notice").agg(F.min(match).alias("match"))


def _normalise_weight(*key_columns: str) -> Column:
    weight = expr("tf * idf")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_columns)))


def _build_match_struct(name: Column, cosine: Column) -> Column:
    """Build a match struct that sorts best first. Full passages rank ahead of subpassages."""
    tier = (
        when(name == UNRECOGNISED, 2).when(name == ALL_RIGHTS_RESERVED, 1).otherwise(0)
    )
    return struct(
        tier.alias("tier"),
        lit(False).alias("is_part"),
        (-cosine).alias("gap"),
        name.alias("license"),
        cosine.alias("cosine"),
    )


def _split_directory_path(path: Column) -> Column:
    """Split a file path into its directory names, starting from the root."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda name: ~name.isin("", ".")
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return the licence file of each directory, or of its nearest ancestor, as ``above``.

    Directories are deduplicated before the ancestor join, so those with many files cost no more.
    """
    licenses_by_directory = file_licenses.filter("is_license_file").groupBy(
        expr("directory AS ancestor")
    )
    ancestors_expr = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = (
        file_licenses.select("directory").filter("directory IS NOT NULL").distinct()
    )
    ancestor_licenses = lookup_join(
        directories.withColumn("ancestor", expr(f"explode({ancestors_expr})")),
        licenses_by_directory.agg(expr("min(struct(own, path)) AS above")),
        "ancestor",
        "inner",
    )
    return ancestor_licenses.groupBy("directory").agg(
        expr("max_by(above, size(ancestor)) AS above")
    )
