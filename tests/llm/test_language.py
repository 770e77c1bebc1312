import pytest
from pyspark.sql.functions import regexp_extract, regexp_replace

from footfall.llm.corpus import read_table
from footfall.llm.language import identify_languages
from footfall.llm.language_model import train_language_model
from footfall.sources.scratch import create_literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

# Synthetic test pages.
ENGLISH = "<p>the and that with this is of the</p>" * 3
GERMAN = "<p>und der die nicht für das ist sich</p>" * 3
FRENCH = "<p>les des une est pour dans que elle</p>" * 3


@pytest.fixture(scope="module")
def model(spark, corpus_data):
    return train_language_model(read_table(spark, corpus_data, "documents"))


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "page_id bigint, url string, html string")
    )


def test_classifies_unseen_pages_without_lang_attribute(spark, corpus_data, model):
    pages_df = read_table(spark, corpus_data, "pages")
    labels = dict(
        collect_sorted_rows(
            pages_df.select("page_id", regexp_extract("html", 'lang="(..)"', 1))
        )
    )
    unlabelled_df = pages_df.withColumn(
        "html", regexp_replace("html", ' lang=".."', "")
    )
    predictions = identify_languages(unlabelled_df, model).collect()
    assert sum(row.lang == labels[row.page_id] for row in predictions) >= 0.97 * len(
        labels
    )


def test_each_signal_contributes_to_prediction(spark, model, as_if_huge):
    background_rows = [
        *[(None, "http://news.big.com/", f'<html lang="en">{ENGLISH}')] * 40,
        *[(None, "http://forum.big.com/", GERMAN)] * 15,
        *[(None, "http://www.petit.com/", FRENCH)] * 10,
    ]
    cases = [
        ("en", None, None),
        ("en", "", ""),
        ("en", "http://other.com/", '<html lang="tlh">12 34'),
        ("es", "http://other.com/", "<HTML LANG='es-MX'>"),
        ("es", "no address", '<meta content="es" http-equiv="Content-Language">'),
        ("de", "https://user@Forum.Big.com:8080/", None),
        ("fr", "http://new.petit.com/", None),
        ("fr", "http://unseen.fr./", None),
        ("de", "http://news.big.com/", f'<html lang="en">{GERMAN}'),
        (
            "fr",
            "http://scripted.org/",
            f"<script>{GERMAN * 9}</script><!-- {GERMAN} -->{FRENCH}",
        ),
        ("de", "http://long.org/", ENGLISH * 1000 + GERMAN * 4000),
    ]
    rows = [
        *background_rows,
        *((n, url, html) for n, (_, url, html) in enumerate(cases)),
    ]
    predictions = identify_languages(make_pages(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0.25 <= row.confidence <= 1 for row in predictions
    )
    by_id = {row.page_id: row for row in predictions}
    assert [by_id[n].lang for n in range(len(cases))] == [case[0] for case in cases]
    assert by_id[2].text_lang is None and by_id[5].host == "forum.big.com"


def test_handles_empty_input_and_no_valid_training_examples(spark, model):
    assert identify_languages(make_pages(spark, []), model).isEmpty()
    invalid_df = create_literal_table(
        spark, [(None, "en"), ("text", None)], "text string, lang string"
    )
    result_df = identify_languages(
        make_pages(spark, [(1, None, GERMAN)]), train_language_model(invalid_df)
    )
    assert result_df.first().lang == "und"
