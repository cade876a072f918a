"""Tests for each stage of the corpus pipeline. The insult and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from returnscope.llm import queries
from returnscope.llm.corpus import store
from returnscope.llm.vocabulary import resolve_tokenizer_path
from returnscope.operators.frames import create_local_df
from returnscope.sources import outputs
from tests.comparing import to_tuples
from tests.llm.samples import SYLLABLES, documents, prose

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
CLEAN_DOCS = {n: prose(n, 80, [*SYLLABLES][n % 3]) for n in range(90)}
TOXIC_DOCS = {n: f"{prose(n, 40)} snollygork {prose(-n, 40)}" for n in range(100, 140)}
UNKNOWN_LANGUAGE_DOCS = {
    200: None,
    201: "",
    202: "404 - 500",
    203: "Это совсем другой язык",
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[3].upper()}
PII_DOCS = {400: f"{prose(400)} me@example.org"}


def write_corpus(spark, output_dir, texts):
    languages = {n: [*SYLLABLES][n % 3] for n in CLEAN_DOCS}
    rows = [
        (n, text, languages.get(n), None, len(text or "")) for n, text in texts.items()
    ]
    documents(spark, rows + rows[:2], EXTRA_COLUMNS_DDL).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n in texts if n < 130]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = CLEAN_DOCS | TOXIC_DOCS | UNKNOWN_LANGUAGE_DOCS | DUPLICATE_DOCS | PII_DOCS
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_affects_only_its_target_documents(spark, corpus_dir):
    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped in zip(
        cleaning_stages,
        [TOXIC_DOCS, UNKNOWN_LANGUAGE_DOCS, DUPLICATE_DOCS, {}],
        strict=True,
    ):
        before = dict(to_tuples(docs_df.select("doc_id", "text")))
        docs_df = store(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert before.keys() - dict(
            to_tuples(docs_df.select("doc_id", "text"))
        ).keys() == set(expected_dropped)

    expected = CLEAN_DOCS | {400: f"{prose(400)} [email]"}
    actual = sorted(to_tuples(docs_df.select("doc_id", "text", "n_chars")))
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    packed_rows = to_tuples(
        pack(spark, docs_df, corpus_dir).select("doc_id", "token_ids")
    )
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in packed_rows
    } == {doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()}


def test_end_to_end_run_packs_retained_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(doc_id for (doc_id,) in to_tuples(packed_df.select("doc_id"))) == [
        *CLEAN_DOCS,
        *PII_DOCS,
    ]


def test_pipeline_resumes_from_failed_stage(spark, corpus_dir, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    row_counts = dict(
        to_tuples(corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path)))
    )

    removed, chunks, sequences = (
        outputs.read_parquet(spark, f"{tmp_path}/{name}").collect()
        for name in ("removed", "packing", "sequences")
    )
    removed_by_stage = {
        "toxicity": TOXIC_DOCS,
        "language_id": UNKNOWN_LANGUAGE_DOCS,
        "simhash_near_dedup": [*DUPLICATE_DOCS, 0, 1],
    }
    assert sorted(removed) == sorted(
        (n, stage) for stage, doc_ids in removed_by_stage.items() for n in doc_ids
    )
    assert (
        row_counts["documents"] - row_counts["removed"]
        == row_counts["pii"]
        == len(CLEAN_DOCS | PII_DOCS)
    )
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in sequences
    }
    for chunk in chunks:
        chunk_tokens = tokens_by_sequence[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk_tokens.tobytes() == chunk.token_ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()
