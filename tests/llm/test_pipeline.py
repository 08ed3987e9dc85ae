"""End-to-end tests for the corpus pipeline. The documents and the toxic term are synthetic."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from provender.llm.queries import load_sentencepiece_codec
from provender.llm.tokenization import decode
from provender.toolkit.workspace import stage_to_parquet
from tests.llm.support import LABELS_SCHEMA, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None, ("a", "b", None)[(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    extra_cols = {
        name: F.lit(1) for name in ("key", "row", "score", "removed_lines", "size")
    }
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(extra_cols)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (n, int("zorblat" in text)) for n, text in texts if n is not None and n < 200
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng = Random(10)
    toxic_texts = {
        n: f"{random_text(rng, 9)} zorblat {random_text(rng, 9)}" for n in range(20)
    }
    clean_texts = {n: random_text(rng, 20) for n in range(20, 200)}
    passage = random_text(rng, 60)
    edge_cases = {
        200: "an unlabelled z0rblat",
        201: f"first\n{passage}",
        202: f"{passage}\nsecond",
        203: clean_texts[30].upper(),
        204: None,
        205: "",
        206: random_text(rng, 50_000),
        None: "no id",
    }
    return [
        *toxic_texts.items(),
        *clean_texts.items(),
        *edge_cases.items(),
        (40, clean_texts[40]),
    ]


def test_each_stage_transforms_previous_stage_output(spark, texts, tmp_path):
    data_dir = write_corpus(spark, tmp_path, texts)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = [docs_df]
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert stage_outputs[-1].dtypes == docs_df.dtypes
        stage_outputs.append(
            stage_to_parquet(run_stage(spark, stage_outputs[-1], data_dir), stage_name)
        )
    stage_outputs[-1] = decode(stage_outputs[-1], load_sentencepiece_codec())
    raw, filtered, line_deduped, doc_deduped, mixed, decoded = (
        Counter((row.doc_id, row.text) for row in df.collect()) for df in stage_outputs
    )

    assert {doc_id for doc_id, _ in raw - filtered} == {*range(20), 200}
    assert (
        line_deduped - filtered == {(202, "second"): 1}
        and line_deduped.total() == filtered.total()
    )
    assert sorted(doc_id for doc_id, _ in line_deduped - doc_deduped) == [40, 203, 205]
    assert set(mixed) <= set(doc_deduped) and set(mixed.values()) <= {1, 2}
    assert mixed.total() > doc_deduped.total() and decoded == mixed
    assert stage_outputs[2].filter("n_chars != length(text)").isEmpty()


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
