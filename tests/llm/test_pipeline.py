import re

import pytest
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lumbung.llm import queries
from lumbung.llm.__main__ import main
from lumbung.llm.corpus import read_corpus
from lumbung.sources.scratch import materialize
from tests.llm.samples import edge_case_rows, fake_private_keys, random_text

NATIVE_QUERIES = [queries.license_scan, queries.quality_rules, queries.secret_scan]
ALL_QUERIES = [
    *(getattr(queries, name) for name in queries.__all__),
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(scattered, corpus_folder):
    # The password is a dummy test value.
    rows = [
        (1, random_text(1)),
        (2, random_text(1)),
        (3, random_text(3)),
        (4, f"{random_text(4)} password=not-real"),
    ]
    data_dir = corpus_folder(
        [*rows, *edge_case_rows()], benchmark=[(1, random_text(3, 12))]
    )
    docs = input_df = read_corpus(scattered, data_dir)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(scattered, docs, data_dir))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    # One of the two long texts with a null doc_id is dropped by the host-level filter.
    assert ids_by_stage[0] == [0, 1, 2, 3, 4, 908, 908, 909, 909, 911]
    assert ids_by_stage[1] == [0, 1, 3, 4, 908, 909, 909, 911]
    assert ids_by_stage[2:] == [[0, 1, 4, 908, 909, 909, 911]] * 3

    processor = SentencePieceProcessor(model_file=queries.piece_model_path())
    redacted = docs.where("doc_id = 4").first()
    assert (
        processor.decode(redacted.ids) == f"{random_text(4)} [REDACTED]"
        and redacted.lossless
    )


def test_private_keys_are_fully_redacted_before_encoding(spark, corpus_folder):
    data_dir = corpus_folder(
        enumerate(f"key: {key}\n\nand so on" for key in fake_private_keys())
    )
    docs = read_corpus(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES[-2:]:
        docs = materialize(stage(spark, docs, data_dir))
    processor = SentencePieceProcessor(model_file=queries.piece_model_path())
    assert {processor.decode(row.ids) for row in docs.collect()} == {
        "key: [REDACTED]\n\nand so on"
    }


def test_downstream_stages_handle_unfiltered_rows(scattered, corpus_folder):
    data_dir = corpus_folder(edge_case_rows(), benchmark=[(1, random_text(3, 12))])
    stages = (stage for _, stage in corpus_pipeline.STAGES[1:])
    counts = [
        stage(scattered, read_corpus(scattered, data_dir), data_dir).count()
        for stage in stages
    ]
    assert counts == [9, 13, 13, 13]


def test_sample_output_is_deduplicated_and_lossless(spark, sample_data, sample_rows):
    texts = dict(sample_rows())
    result = corpus_pipeline.run(spark, sample_data()).collect()
    assert len(texts) / 2 < len({texts[row.doc_id] for row in result}) == len(result)
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in result)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_input_returns_no_rows(spark, corpus_folder, query):
    assert query(spark, corpus_folder()).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_rule_based_scans_use_no_python_workers(
    spark, corpus_folder, capsys, monkeypatch, query
):
    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, corpus_folder(edge_case_rows(100))).explain("formatted")
    plans = capsys.readouterr().out
    assert "split(" in plans and not re.search("Python|Arrow|Pandas|RDD", plans)


def test_cli_writes_parquet_output(spark, corpus_folder, out_dir):
    main(
        [
            "html_extraction",
            "--data",
            corpus_folder(pages=[(1, "u", "<p>Hi")]),
            "--out",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).collect() == [(1, "u", "Hi", 2)]
