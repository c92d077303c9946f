"""Tests that query plans contain one Python operator where required and none otherwise."""

import numpy as np
import pytest

from tests.llm.corpora import write_data_dir, documents, count_python_operators
from tremora.llm import bpe, chat, imatch, language_id, packing, reports
from tremora.llm.corpus import read_documents


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("plans"), documents(spark, [(1, "some text")])
    )


@pytest.mark.usefixtures("tokenizer_file")
def test_reused_udf_results_are_computed_once(spark, data_dir):
    docs_df = read_documents(spark, data_dir)
    filters = language_id.LanguageFilters.of({"ka": np.arange(9)})
    assert count_python_operators(reports.token_digests(spark, data_dir)) == 1
    assert (
        count_python_operators(
            packing.split_into_pieces(docs_df, bpe.load_vocabulary(), end_id=1)
        )
        == 1
    )
    assert count_python_operators(language_id.filter_by_language(docs_df, filters)) == 1


def test_license_chat_and_fingerprint_plans_have_no_python_operators(spark, data_dir):
    docs_df = read_documents(spark, data_dir)
    turns_df = docs_df.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "lang AS role", "text"
    )
    assert count_python_operators(reports.document_licenses(spark, data_dir)) == 0
    assert count_python_operators(chat.format_conversations(turns_df)) == 0
    assert (
        count_python_operators(
            imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df))
        )
        == 0
    )
