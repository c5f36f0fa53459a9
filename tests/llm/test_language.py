import pytest
from pyspark.sql import functions as F

from tests.comparing import data_dir
from tests.llm.corpora import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.language import (
    drop_unknown_languages,
    identify_languages,
    train_language_model,
)
from tillflow.llm.plans.queries import (
    train_corpus_language_model,
    predict_languages,
    read_corpus_table,
)

# Three synthetic languages; the first two share half their letters.
ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "äöüxyz"}


@pytest.fixture(scope="module")
def model(session):
    rows = [
        (n, generate_text(n, 3000, ALPHABETS[lang]), lang)
        for n, lang in enumerate(ALPHABETS)
    ]
    rows += [
        (7, generate_text(7, 3000, "qrs"), None),
        (8, None, "aa"),
        (None, "12 34", "dd"),
    ]
    training_df = session.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_model(training_df)


def collect_predictions(spark, model, *texts):
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == list(ALPHABETS)


def test_reports_language_shares_for_mixed_text(spark, model):
    aa_text = generate_text(10, 700, ALPHABETS["aa"])
    bb_text = generate_text(11, 300, ALPHABETS["bb"])
    monolingual, mixed, with_loanword = collect_predictions(
        spark,
        model,
        aa_text.upper(),
        f"{aa_text} {bb_text}",
        f"{bb_text} abc {bb_text}",
    )
    assert (monolingual.lang_pred, monolingual.score, monolingual.shares) == (
        "aa",
        1,
        {"aa": 1},
    )
    assert mixed.lang_pred == "aa"
    assert mixed.shares == pytest.approx({"aa": 0.7, "bb": 0.3}, abs=0.03)
    assert with_loanword.shares == {"bb": 1}


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(12, 100_000, ALPHABETS['aa'])} {generate_text(13, 200_000, ALPHABETS['bb'])}"
    assert collect_predictions(spark, model, text)[0].lang_pred == "bb"


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 34 = 46 😀",
        "это написано на другом языке",
        generate_text(14, 4, "äöüxyz"),
    ]
    predictions = collect_predictions(spark, model, *texts)
    assert [row.lang_pred for row in predictions[:3]] == ["und"] * 3
    assert predictions[3].lang_pred in ALPHABETS
    assert [row.score for row in predictions] == [0, 0, 0, 0, 1]
    filtered_df = drop_unknown_languages(
        create_documents_df(spark, enumerate(texts)), model
    )
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == [(4, texts[4])]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions_df = identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model
    )
    assert to_sorted_tuples(predictions_df, "doc_id") == to_sorted_tuples(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in predictions_df.collect())


def test_model_without_languages_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(1, "some words")]).withColumn(
        "lang", F.lit(None)
    )
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert to_sorted_tuples(predictions_df) == [(1, "und", 0.0, {})]


def test_raises_when_labels_exceed_max_languages(spark):
    docs = create_documents_df(spark, enumerate("abc")).withColumn(
        "lang", F.col("text")
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs, max_languages=2)


def test_held_out_documents_are_predicted_but_excluded_from_training(spark):
    docs = read_corpus_table(spark, data_dir("sf0.01"))
    joined_df = predict_languages(spark, data_dir("sf0.01")).join(docs, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0]
        > 0.98
    )
    relabelled_df = joined_df.withColumn("lang", F.expr("if(held_out, 'xx', lang)"))
    assert "xx" not in train_corpus_language_model(relabelled_df).languages
