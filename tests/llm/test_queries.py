"""Tests for the built-in corpus queries on the supplied datasets."""

import html
import re
import zlib

import pandas as pd
import pytest

from tests.llm.corpus import words_of
from tests.support import Extracts, assert_same_rows
from tillstar.llm import queries
from tillstar.llm.html_text import main_text


@pytest.fixture(scope="module")
def tables(data_dir):
    extracts = Extracts(data_dir / "sf0.01")
    ids_pdf = extracts.table("SELECT doc_id FROM documents").to_pandas()
    extracts.database.register(
        "folds", ids_pdf.assign(held_out=assign_folds(ids_pdf.doc_id, 7) == 2)
    )
    return extracts


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def join_input_table(result, sf_dir, table_name):
    input_pdf = pd.read_parquet(f"{sf_dir}/{table_name}.parquet")
    return result.toPandas().merge(input_pdf, on=input_pdf.columns[0], validate="1:1")


def marked_article(page):
    blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicates", "url_verdicts", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, tables, name):
    result = getattr(queries, name)(spark, tables.folder)
    expected_sql = queries.read_expected_sql(name)
    assert result.columns == tables.table(expected_sql).column_names
    assert_same_rows(result.toArrow(), tables.table(expected_sql))


def test_language_model_scores_have_exact_counts_and_compress_unseen_text(
    spark, tables
):
    result = queries.language_model_scores(spark, tables.folder).toArrow()
    assert_same_rows(result, tables.table(queries.read_expected_sql("unigram_scores")))
    assert result.to_pandas().query("held_out").bits_per_byte.median() < 2.3


def test_shards_contain_each_document_exactly_once(spark, tables):
    joined_pdf = join_input_table(
        queries.shards(spark, tables.folder), tables.folder, "documents"
    )
    encoded = joined_pdf.text.map(str.encode)
    assert sorted(joined_pdf.groupby("shard").size()) == [62] * 8 + [63] * 8
    assert joined_pdf.text_crc32.equals(encoded.map(zlib.crc32))
    assert joined_pdf["size"].equals(encoded.map(len) + 1)


@pytest.mark.parametrize(
    ("query", "label", "rare", "least"),
    [
        (queries.quality_scores, "quality", 0, 0.98),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_classifier_precision_and_recall_on_held_out_minority_class(
    spark, data_dir, query, label, rare, least
):
    sf_dir = str(data_dir / "sf0.1")
    joined_pdf = join_input_table(query(spark, sf_dir), sf_dir, "labels")
    assert joined_pdf.held_out.equals(assign_folds(joined_pdf.doc_id, 5) == 0)
    actual, predicted = (
        joined_pdf[joined_pdf.held_out][column] == rare
        for column in (label, "predicted")
    )
    assert min(predicted[actual].mean(), actual[predicted].mean()) >= least


def test_training_labels_exclude_held_out_fold(spark, tables):
    labels_pdf = queries.read_training_labels(spark, tables.folder, "toxic").toPandas()
    assert set(assign_folds(labels_pdf.doc_id, 5)) == {1, 2, 3, 4}


def test_source_word_counts_are_close_to_targets(spark, tables):
    joined_pdf = join_input_table(
        queries.source_mix(spark, tables.folder), tables.folder, "documents"
    )
    by_source = joined_pdf.groupby("source")
    assert joined_pdf["size"].equals(joined_pdf.text.map(words_of).map(len))
    assert by_source.target.first().sum() == pytest.approx(joined_pdf["size"].sum())
    assert list(by_source.taken.sum()) == pytest.approx(
        list(by_source.target.first()), rel=0.01
    )
    assert (joined_pdf.taken <= 3 * joined_pdf["size"]).all()


def test_main_texts_match_article_elements(spark, tables):
    joined_pdf = join_input_table(
        queries.main_texts(spark, tables.folder), tables.folder, "pages"
    )
    assert joined_pdf.text.equals(joined_pdf.html.map(marked_article))
    assert joined_pdf.n_chars.equals(joined_pdf.text.map(len))


def test_extracts_most_articles_without_semantic_markup(tables):
    def strip_semantic_markup(page):
        for tag, css_class in {"nav": "k", "article": "l", "footer": "m"}.items():
            page = page.replace(f"<{tag}>", f'<div class="{css_class}">').replace(
                f"</{tag}>", "</div>"
            )
        return page.replace('class="ad"', 'class="n"')

    pages = tables.table("SELECT html FROM pages").to_pandas().html
    assert (
        pages.map(strip_semantic_markup).map(main_text) == pages.map(marked_article)
    ).mean() > 0.8
