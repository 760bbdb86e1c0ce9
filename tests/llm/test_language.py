from __future__ import annotations

import re
import zlib
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import language
from cardwarden.llm.corpus import read_table
from cardwarden.llm.language import (
    DOCUMENT_NGRAMS,
    count_ngrams,
    identify_language,
    filter_known_languages,
    language_predictions,
    learn_profiles,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset

# Three synthetic languages, two of which have overlapping alphabets.
ALPHABETS = {"aa": "aabcdefghijklmnop", "bb": "eeeghijqrstuvw", "cc": "абвгдежз"}
TRAINING_ROWS = [
    (n, generate_text(300, n, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 3)
]


def reference_ngram_counts(text: str) -> Counter:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = [
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    ]
    indexed_ngrams = (enumerate(reversed(ngram)) for ngram in ngrams if ngram != " ")
    return Counter(
        sum(ord(char) << 21 * position for position, char in chars)
        for chars in indexed_ngrams
    )


def reference_ngram_profile(text: str, size: int) -> dict[int, int]:
    counts = reference_ngram_counts(text)
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(20, None, "aa"), (21, "123", "dd"), (22, "no label", None)]
    return learn_profiles(
        create_documents_df(
            spark, TRAINING_ROWS + invalid_rows, "lang string"
        ).repartition(3),
        size=500,
    )


@settings(deadline=None)
@given(st.text("abBЯя你 .1\n", max_size=40), st.integers(1, 50))
def test_ngram_counts_are_independent_of_window_size(text, window_size):
    with patch.object(language, "WINDOW", window_size):
        assert dict(zip(*count_ngrams(text))) == reference_ngram_counts(text)


def test_score_uses_out_of_place_distance(spark, profiles):
    def predict_language(text: str) -> tuple[str, float]:
        doc_profile = reference_ngram_profile(text, DOCUMENT_NGRAMS)
        distance, lang = min(
            (
                sum(
                    abs(rank - ranks[g]) if g in ranks else 500
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        return lang, 1 - distance / (500 * len(doc_profile))

    training_texts = {
        lang: " ".join(text for _, text, label in TRAINING_ROWS if label == lang)
        for lang in ALPHABETS
    }
    reference_profiles = {
        lang: reference_ngram_profile(text, 500)
        for lang, text in training_texts.items()
    }
    texts = [
        generate_text(num_words, 50, alphabet)
        for alphabet in [*ALPHABETS.values(), "ωψ"]
        for num_words in (1, 20, 400)
    ]
    result = identify_language(create_documents_df(spark, enumerate(texts)), profiles)
    assert profiles.languages == list(ALPHABETS)
    assert to_multiset(result.select("text", "lang_pred", "score")) == to_multiset(
        (t, *predict_language(t)) for t in texts
    )


def test_prediction_uses_full_text(profiles):
    text = f"{generate_text(60_000, 1, ALPHABETS['aa'])} {generate_text(150_000, 2, ALPHABETS['cc'])}"
    assert profiles.closest(text)[0] == "cc"


def test_identify_language_handles_edge_case_rows(spark, profiles):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    result = identify_language(docs, profiles)
    assert to_multiset(result.drop("lang_pred", "score")) == to_multiset(
        docs.drop("score")
    )
    undetermined = result.filter("lang_pred = 'und'").select("doc_id", "score")
    assert to_multiset(undetermined) == to_multiset([(1, 0.0), (2, 0.0), (3, 0.0)])
    assert result.filter("score NOT BETWEEN 0 AND 1").isEmpty()


def test_filter_drops_non_alphabetic_and_unknown_language_texts(spark, profiles):
    rows = [
        (1, TRAINING_ROWS[0][1]),
        (1, TRAINING_ROWS[0][1]),
        (2, generate_text(50, 1, "αβγδε")),
        (3, "12 34"),
        (4, None),
    ]
    docs = create_documents_df(spark, rows)
    assert to_multiset(filter_known_languages(docs, profiles)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = learn_profiles(create_documents_df(spark, [], "lang string"))
    docs = create_documents_df(spark, [(1, "text"), (2, "?")])
    assert to_multiset(identify_language(docs, empty_profiles).select("lang_pred")) == {
        ("und",): 2
    }
    assert to_multiset(
        filter_known_languages(docs, empty_profiles).select("doc_id")
    ) == {(1,): 1}
    assert identify_language(create_documents_df(spark, []), profiles).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(
            create_documents_df(spark, TRAINING_ROWS, "lang string"), max_languages=2
        )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    ids = range(40)
    labels = ["held" if zlib.crc32(str(n).encode()) % 5 == 0 else "seen" for n in ids]
    docs = create_documents_df(
        spark, [(n, generate_text(30, n), labels[n]) for n in ids], "lang string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = language_predictions(spark, str(tmp_path)).drop("score")
    assert to_multiset(result) == to_multiset(
        (n, labels[n] == "held", "seen") for n in ids
    )


def test_sample_meets_held_out_accuracy_and_retention_thresholds(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "doc_id", "lang"))
    held_out = language_predictions(spark, medium_dir).filter("held_out").collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    docs = read_table(spark, medium_dir)
    assert filter_known_languages(docs, learn_profiles(docs)).count() >= 0.995 * len(
        labels
    )
