import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from patronage.llm import language, queries
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
)

TRAINING_SAMPLES = [
    (lang, generate_text(seed, 150, lang)) for lang in SYLLABLES for seed in range(4)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [
        (None, generate_text(9, 50)),
        ("und", generate_text(9, 50)),
        ("dd", None),
        ("dd", "123"),
    ]
    langs, texts = zip(*TRAINING_SAMPLES, *invalid_samples)
    return language.train(create_documents_df(spark, texts, lang=langs), bucket_bits=22)


def count_ngrams(text: str) -> Counter:
    padded = " " + re.sub(r"[\W\d_]", " ", text.lower()) + "  "
    ngrams = (padded[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 1))
    return Counter(ngram for ngram in ngrams if ngram.strip())


def naive_bayes(text: str) -> tuple[str, float]:
    counts_by_lang = {lang: Counter() for lang in SYLLABLES}
    for lang, sample in TRAINING_SAMPLES:
        counts_by_lang[lang] += count_ngrams(sample)
    vocabulary = set().union(*counts_by_lang.values())
    text_counts = count_ngrams(text)
    log_likelihoods = {
        lang: sum(
            text_counts[ngram]
            * math.log(
                (lang_counts[ngram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocabulary))
            )
            for ngram in text_counts.keys() & vocabulary
        )
        for lang, lang_counts in counts_by_lang.items()
    }
    predicted_lang = max(log_likelihoods, key=log_likelihoods.get)
    margins = np.array(list(log_likelihoods.values())) - log_likelihoods[predicted_lang]
    return predicted_lang, 1 / np.exp(margins / math.sqrt(text_counts.total())).sum()


def test_held_out_accuracy(spark, sample_dir):
    docs = load_sample_documents(sample_dir)
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.97


def test_matches_naive_bayes_without_feature_hashing(spark, model):
    mixed_language_text = (
        generate_text(1, 6_000, "aa") + " " + generate_text(2, 20_000, "bb")
    )
    texts = ["Ko", "GE, ko", "ta en 7", "Да", "kami ung", mixed_language_text]
    rows = sorted(
        language.identify_language(create_documents_df(spark, texts), model).collect()
    )
    for row, (lang, score) in zip(rows, map(naive_bayes, texts), strict=True):
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, rel=1e-4))
    assert rows[-1].lang_pred == "bb"


def test_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    texts = [None, "", "12 + ½ 😀", "ωψ", "ωψ"]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 2, 3, 3]), "score lang_pred lang"
    )
    predictions = [
        (row.lang_pred, row.score)
        for row in language.identify_language(docs_df, model).collect()
    ]
    assert predictions == [("und", 0.0)] * 3 + [("aa", pytest.approx(1 / 3))] * 2


def test_filter_keeps_high_confidence_texts_in_target_languages(spark, model):
    texts = [
        generate_text(20, 30, "aa"),
        generate_text(21, 30, "cc"),
        None,
        "123",
        "ωψ ξφ θλ",
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts), "score lang_pred"
    )
    assert language.filter_by_language(docs_df, model).collect() == docs_df.take(2)
    assert language.filter_by_language(
        docs_df, model, languages=["aa"]
    ).collect() == docs_df.take(1)


def test_model_save_load_round_trip(spark, tmp_path):
    langs, texts = zip(*TRAINING_SAMPLES)
    model = language.train(
        create_documents_df(spark, texts, lang=langs), order=2, bucket_bits=8
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = language.LanguageModel.load(spark, str(tmp_path / "model"))
    np.testing.assert_equal(vars(loaded_model), vars(model))


def test_empty_input_and_empty_training_set(spark, model):
    empty_df = create_documents_df(spark, [], lang=[])
    assert language.identify_language(empty_df, model).collect() == []
    empty_model = language.train(empty_df)
    docs_df = create_documents_df(spark, ["word", "1", None])
    assert {
        row.lang_pred
        for row in language.identify_language(docs_df, empty_model).collect()
    } == {"und"}
    assert language.filter_by_language(docs_df, empty_model).collect() == docs_df.take(
        1
    )
