"""Shared fixtures for the corpus operator tests."""

import pytest

from returnscope.llm import queries
from returnscope.llm.vocabulary import PieceVocabulary, resolve_tokenizer_path
from returnscope.queries import tables


@pytest.fixture(scope="session")
def vocabulary():
    return PieceVocabulary.load(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="session")
def sample_corpus(spark, shop_dir):
    """Load the smallest corpus and its labels as a pandas DataFrame indexed by ``doc_id``."""
    documents_df, labels_df = (
        tables.read(spark, shop_dir, t) for t in (queries.DOCUMENTS, queries.LABELS)
    )
    return (
        documents_df.join(labels_df, "doc_id", "left")
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
