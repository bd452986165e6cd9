import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopeline.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    filter_by_language,
    learn_languages,
)
from scopeline.llm.queries import predicted_languages, read_corpus
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    random_words,
    collect_retained_documents,
)
from tests.support import make_df, collect_tuples

# Use eleven synthetic languages so that the language bitmasks need more than one byte.
ALPHABETS = [
    "abc",
    "def",
    "ghi",
    "jkl",
    "mno",
    "pqr",
    "stu",
    "vwx",
    "äöü",
    "жщы",
    "漢字語",
]


def make_labelled_texts(spark, rows):
    return make_df(spark, "text string, lang string", rows)


def random_text(rng, alphabet, count):
    return " ".join(random_words(rng, count, alphabet))


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(15)
    rows = [
        (random_text(rng, alphabet, 300), alphabet) for alphabet in [*ALPHABETS, "def"]
    ]
    return learn_languages(
        make_labelled_texts(
            spark, [*rows, ("yyy zzz", None), (None, "abc"), (None, "def")]
        )
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = (
        predicted_languages(spark, sample_dir)
        .join(read_corpus(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_prediction_uses_full_text_regardless_of_case_or_script(spark, filters):
    rng = random.Random(16)
    texts = [random_text(rng, alphabet, 20).upper() for alphabet in ALPHABETS]
    mixed_text = random_text(rng, "abc", 3000) + random_text(rng, "ghi", 5000)
    predictions = collect_sorted_by_id(
        identify_languages(make_documents(spark, [*texts, mixed_text]), filters)
    )
    assert [row.lang_pred for row in predictions] == [*ALPHABETS, "ghi"]
    assert min(row.score for row in predictions[:-1]) > 0.9 and predictions[
        -1
    ].score == pytest.approx(5 / 8, abs=0.03)


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, filters
):
    predictions = collect_sorted_by_id(
        identify_languages(
            make_documents(spark, ["12 + 3 😀", "́", "yyy zzz", *EDGE_CASE_TEXTS]),
            filters,
        )
    )
    assert [row[1:] for row in predictions[:6]] == [
        ("und", 0.0),
        ("und", 0.0),
        ("def", 0.0),
        *[("und", 0.0)] * 3,
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(17)
    narrow_text = random_text(rng, "xyz", 4)
    wide_text = random_text(rng, "abcdefghij", 800)
    undersized_filters = learn_languages(
        make_labelled_texts(spark, [(wide_text, "wide"), (narrow_text, "narrow")]),
        cell_bits=12,
    )
    assert np.max(undersized_filters.false_positive_rates()) > 0.7
    text = f"{narrow_text} " * 200 + random_text(rng, "klmnopqrst", 800)
    ((language, score),) = collect_tuples(
        identify_languages(make_documents(spark, [text]), undersized_filters),
        "lang_pred",
        "score",
    )
    assert language == "narrow" and score == pytest.approx(0.5, abs=0.15)


def test_filter_by_language_keeps_known_languages(spark, filters):
    docs = make_documents_with_conflicts(
        spark,
        [
            (1, "abc cab"),
            (1, "abc cab"),
            (None, "fed def"),
            (2, None),
            (3, "42"),
            (4, "yyy"),
        ],
    )
    assert collect_retained_documents(filter_by_language(docs, filters)) == [
        (1, "abc cab"),
        (1, "abc cab"),
        (None, "fed def"),
    ]
    assert collect_retained_documents(
        filter_by_language(docs, filters, wanted=["def"])
    ) == [(None, "fed def")]


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents_with_conflicts(spark, [(1, "some words")])
    assert collect_tuples(identify_languages(docs, learn_languages(docs))) == [
        (1, "und", 0.0)
    ]


def test_rejects_more_than_max_languages(spark):
    with pytest.raises(ValueError, match="at most"):
        learn_languages(
            make_labelled_texts(
                spark, [("a", str(number)) for number in range(MAX_LANGUAGES + 1)]
            )
        )
