import random
import zlib
from collections import Counter
from math import exp, log

import pytest

from readmeter.llm import language, queries
from readmeter.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {"aa": SYLLABLES, "zz": "ßch zür ый ko ti äng".split()}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 50, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(20)
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (None, "none"), ("123", "digits"), ("text", None)],
            LABELLED_SCHEMA,
        )
    )


def count_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(padded) - size + 1)
    )


def test_scores_match_naive_bayes_posteriors(spark):
    rows = [("abab ab", "x"), ("Ba", "x"), ("Ba", "x"), ("bb äb", "y")]
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in rows if label == lang), Counter()
        )
        for lang in "xy"
    }
    vocab = counts["x"] | counts["y"]

    def joint_probability(text, lang, prior):
        total = counts[lang].total() + 0.1 * len(vocab)
        return prior * exp(
            sum(
                log((counts[lang][n] + 0.1) / total)
                for n in count_ngrams(text).elements()
                if n in vocab
            )
        )

    docs_df = table(spark, enumerate(["b", "AB", "bb", "q"]))
    for _, text, prediction in collect_rows(
        identify_language(
            docs_df, train_language_model(table(spark, rows, LABELLED_SCHEMA))
        )
    ):
        x = joint_probability(text, "x", 0.75)
        y = joint_probability(text, "y", 0.25)
        assert prediction == {
            "lang": "x" if x > y else "y",
            "score": pytest.approx(max(x, y) / (x + y), rel=1e-5),
        }


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, model):
    rng = random.Random(2)
    mostly_zz_text = f"{random_text(rng, 20_000)} {random_text(rng, 100_000, SYLLABLES_BY_LANGUAGE['zz'])}"
    expected = {
        None: "und",
        "": "und",
        "12 + 3 = 😀": "und",
        "BAMURE": "aa",
        mostly_zz_text: "zz",
    }
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in expected] * 2),
        "lang",
        "score",
        "_language",
    )
    assert model.languages == ["aa", "zz"]
    assert_rows(
        identify_language(docs_df, model).select("text", "language.lang"),
        [*expected.items()] * 2,
    )
    assert_rows(
        filter_by_language(docs_df, model, languages=["aa"]),
        [(None, "BAMURE", "extra", "extra", "extra")] * 2,
    )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark, model):
    tied_model = train_language_model(
        table(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    docs_df = table(spark, [(1, "same")])
    assert_rows(
        identify_language(docs_df, tied_model).select("language.*"), [("a", 0.5)]
    )
    assert_rows(filter_by_language(docs_df, tied_model), [])


def test_handles_empty_inputs(spark, model):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_language(table(spark, [(1, "word")]), empty_model).select(
            "language.*"
        ),
        [("und", 0.0)],
    )
    assert_rows(filter_by_language(table(spark, []), model), [])


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(table(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA))


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_parquet_rows(data_dir, "documents")
    }
    rows = collect_rows(queries.language_predictions(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
