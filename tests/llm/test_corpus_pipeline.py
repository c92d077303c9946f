"""End-to-end pipeline tests on a synthetic corpus with one injected defect per cleaning stage."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, library_ids, generate_text
from tremora.sources import scratch
from tremora.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(0)
    clean_rows = [
        (n, generate_text(rng, 200, lang), lang, "web")
        for n, lang in enumerate(["ka", "br"] * 40)
    ]
    clean_rows.append((None, generate_text(rng, 20_000), None, None))
    passage = clean_rows[0][1][200:800]
    unknown_language_text = generate_text(rng, 200).translate(
        str.maketrans("katomirs", "qyvxpjfc")
    )
    dirty_rows = [
        (100, generate_text(rng, 200).replace(" ", "$$ "), "ka", "web"),
        (101, unknown_language_text, None, "web"),
        (102, clean_rows[2][1].capitalize(), "ka", "web"),
        (
            103,
            f"{generate_text(rng, 100)} {passage} {generate_text(rng, 100)}",
            "ka",
            "web",
        ),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            clean_rows[5],
            *dirty_rows,
            *enumerate(EDGE_CASE_TEXTS, start=200),
        ],
    )
    docs = corpora.with_clashing_columns(
        docs, "kept", "score", "fingerprint", "ids", "start"
    )
    input_dtypes, dirty_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        output_rows = docs.collect()
        assert {row[:4] for row in output_rows} >= set(clean_rows)
        dirty_ids_by_stage.append(
            sorted(row.doc_id for row in output_rows if row[:4] not in clean_rows)
        )
    assert dirty_ids_by_stage == [[101, 102, 103], [102, 103], [103], [103]]
    assert len(output_rows) == len(clean_rows) + 1
    assert [row.doc_id for row in output_rows if passage[200:400] in row.text] == [0]

    token_ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, "").orderBy("start").collect()
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        row.doc_id: [*library_ids(row.text), 1] for row in output_rows
    }


def test_run_cleans_up_intermediate_scratch_files(spark, tmp_path, monkeypatch):
    rng = Random(1)
    rows = [(n, generate_text(rng, 200), "ka", "web") for n in range(30)]
    data_dir = corpora.write_data_dir(tmp_path, documents(spark, rows))
    monkeypatch.setattr(
        scratch, "checkpoint_root", lambda _: (tmp_path / "shared").as_uri()
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert {piece.doc_id for piece in packed_df.collect()} == set(range(30))
    remaining_files = {
        file.as_uri() for file in (tmp_path / "shared").rglob("*.parquet")
    }
    assert remaining_files == set(packed_df.inputFiles())
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == 30


def test_run_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, corpora.write_data_dir(tmp_path, documents(spark, []))
    )
    assert packed_df.collect() == [] and {"doc_id", "sequence_id", "ids"} <= set(
        packed_df.columns
    )
