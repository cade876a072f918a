"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory.
All stages except the last preserve the document schema. To run the pipeline as a job::

    spark-submit corpus_pipeline.py --corpus FOLDER --output FOLDER
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm import packing, privacy, queries, simhash_dedup
from returnscope.llm.corpus import ID, TEXT, releasing_shuffles, store
from returnscope.operators.frames import create_local_df
from returnscope.plans.application import StageLog
from returnscope.queries import tables
from returnscope.session import build_session
from returnscope.sources import outputs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, all rows are kept."""
    model = queries.fit_toxicity_model(docs, tables.read(spark, sf_dir, queries.LABELS))
    return model.keep_harmless(docs, queries.TOXICITY_THRESHOLD)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language.

    ``lang`` is optional per document, but if no document has one, all rows are dropped.
    """
    return queries.fit_language_identifier(docs).keep_recognised(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that reveal it, then recompute ``n_chars``.

    No rows are dropped, and rows with null text are unchanged.
    """
    n_chars = F.coalesce(F.length(TEXT).cast("long"), "n_chars")
    return privacy.sanitise(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 4,096-token sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = tables.read(spark, sf_dir, queries.DOCUMENTS)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the stages as a resumable job and return row counts as ``table`` and ``rows``.

    Each stage writes a table named after it under ``output``. Two more tables follow:
    ``sequences`` (the training token ids) and ``removed`` (the ``doc_id`` and ``stage`` of every
    dropped row). A rerun with the same directories resumes from the first incomplete table, so
    use a new ``output`` if the documents have changed.
    """
    stage_log = StageLog(spark, f"{output}/stages", sf_dir)
    finished_stages = stage_log.finished_stages()
    docs = tables.read(spark, sf_dir, queries.DOCUMENTS)
    results = {queries.DOCUMENTS: docs}

    def run_or_load_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if name not in finished_stages:
            stage_log.run(name, lambda: _write(compute(), f"{output}/{name}"))
        results[name] = outputs.read_parquet(spark, f"{output}/{name}")
        return results[name]

    for name, stage in STAGES:
        docs = run_or_load_stage(name, partial(stage, spark, docs, sf_dir))
    *document_results, _ = results.items()
    run_or_load_stage("sequences", partial(packing.assemble_sequences, docs))
    run_or_load_stage("removed", partial(_find_removed_ids, document_results))
    row_counts = [(name, df.count()) for name, df in results.items()]
    return create_local_df(spark, row_counts, "table string, rows long")


def _write(df: DataFrame, path: str) -> None:
    with releasing_shuffles(df.sparkSession):
        outputs.write_parquet(df, path)


def _find_removed_ids(results: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Return the ids dropped by each stage, preserving duplicates."""
    removed_dfs = (
        before.select(ID).exceptAll(after.select(ID)).withColumn("stage", F.lit(name))
        for (_, before), (name, after) in pairwise(results)
    )
    return reduce(DataFrame.union, removed_dfs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each table's row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="holds documents and labels as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where the tables are published"
    )
    options = parser.parse_args(argv)
    run_pipeline(build_session("corpus pipeline"), options.corpus, options.output).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
