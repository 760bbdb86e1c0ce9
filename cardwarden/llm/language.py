"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or a language. A text is assigned to
the language whose profile has the smallest out-of-place distance to its own. N-grams are one to
three characters long and are extracted from lower-cased words padded with a space on each side.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from cardwarden.llm.arrays import find_run_offsets
from cardwarden.llm.corpus import read_table, valid_text
from cardwarden.llm.tasks import Columns, map_texts, make_struct_udf

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 400
MAX_LANGUAGES = 500

# Prose in a known language scores at least 0.5; gibberish and unrelated languages usually less.
MIN_SCORE = 0.4

# Each n-gram is encoded as a single integer by bit-packing its code points.
CODE_BITS = 21
SPACE = ord(" ")
OTHER, MARK, LETTER = range(3)

# Long texts are processed in windows of this many characters, and the counts are summed.
WINDOW = 1 << 18


class LanguageProfiles:
    """Ranked n-grams for each language, stored for vectorised lookup."""

    def __init__(
        self, ranked_ngrams: Mapping[str, Sequence[int]], size: int = LANGUAGE_NGRAMS
    ):
        self.size = size
        self.languages = sorted(ranked_ngrams)
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self._ngrams = np.array(
            sorted({np.iinfo(np.int64).max}.union(*ranked_ngrams.values()))
        )
        self._ranks = np.full(
            (len(self._ngrams), len(ranked_ngrams)), -size, np.min_scalar_type(-size)
        )
        for column, language in enumerate(self.languages):
            rows = self._ngrams.searchsorted(ranked_ngrams[language])
            self._ranks[rows, column] = np.arange(len(rows))

    def closest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum distance``."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:DOCUMENT_NGRAMS]]
        rows = self._ngrams.searchsorted(profile)
        rows[self._ngrams[rows] != profile] = -1
        rank_diffs = np.abs(self._ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self.size).sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - float(distances[best_index]) / (
            len(profile) * self.size
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and counts, or empty arrays if it has no letters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    char_classes = _build_character_class_table().take(code_points)
    if char_classes.max() != LETTER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code_points = np.where(char_classes, code_points, SPACE)
    ngrams, counts = _count_window_ngrams(code_points, 0)
    for start in range(WINDOW, len(code_points), WINDOW):
        window_ngrams, window_counts = _count_window_ngrams(code_points, start)
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, window_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts])).astype(
            np.int64
        )
    return ngrams, counts


def learn_profiles(
    labelled_docs: DataFrame,
    size: int = LANGUAGE_NGRAMS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``.

    N-grams are counted over the full text of every row, and ties are broken by code point. Rows
    with no label or no letters are ignored. To bound the model size, raises ``ValueError`` if there
    are more than ``max_languages`` labels.
    """

    def count_by_language(batch: pa.RecordBatch) -> Columns:
        texts_by_lang = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[language].append(text)
        ngrams, counts = zip(
            *(count_ngrams(" ".join(texts)) for texts in texts_by_lang.values())
        )
        lang_indices = np.repeat(
            np.arange(len(texts_by_lang)), [len(lang_ngrams) for lang_ngrams in ngrams]
        )
        return (
            pa.array(list(texts_by_lang)).take(lang_indices),
            np.concatenate(ngrams),
            np.concatenate(counts),
        )

    training_docs = labelled_docs.filter("lang IS NOT NULL").select(
        expr("string(lang) AS lang"), valid_text()
    )
    counts = map_texts(
        training_docs, count_by_language, "lang string, ngram long, n long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "ngram")
    profiles = (
        counts.groupBy("lang", "ngram")
        .agg(expr("sum(n) AS n"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(expr("array_sort(collect_list(struct(rank, ngram))).ngram"))
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"the rows are labelled with more than {max_languages} languages"
        )
    return LanguageProfiles(dict(profiles), size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` from 0 to 1 to ``docs``.

    The prediction uses the full text and no other column. Returns ``und`` and 0 if the text is null
    or has no letters, or if there are no profiles. Ties are broken by language name. Duplicate rows
    are preserved, existing ``lang_pred`` and ``score`` columns are overwritten, and empty input
    returns an empty result.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a known language.

    Texts with no letters are always dropped. If there are no profiles, all other rows are kept.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.filter(
        (prediction["language"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train profiles with 20% of documents held out, then predict every document's language."""
    is_held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = read_table(spark, folder).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    def predict_batch(texts: pa.Array) -> Columns:
        return zip(*(profiles.closest(text.as_py()) for text in texts))

    return make_struct_udf(spark, predict_batch, "language string, score double")(
        valid_text()
    )


def _count_window_ngrams(
    code_points: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in one window and do not cross a word boundary."""
    unigrams = code_points[start : start + WINDOW + 2].astype(np.int64)
    bigrams = unigrams[:-1] << CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_BITS | unigrams[2:]
    all_ngrams = np.concatenate([unigrams[:WINDOW], bigrams[:WINDOW], trigrams])
    all_ngrams.sort()
    run_offsets = find_run_offsets(all_ngrams)
    ngrams = all_ngrams[run_offsets[:-1]]
    spans_words = (ngrams >> 2 * CODE_BITS > 0) & (
        (ngrams >> CODE_BITS) % 2**CODE_BITS == SPACE
    )
    is_valid = (
        ~spans_words & (ngrams != SPACE) & (ngrams != (SPACE << CODE_BITS | SPACE))
    )
    return ngrams[is_valid], (run_offsets[1:] - run_offsets[:-1])[is_valid]


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Combining marks count as part of a word, but not as letters.
    """
    class_by_category = {"L": LETTER, "M": MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [class_by_category.get(category[0], OTHER) for category in categories], np.uint8
    )
