import pytest

from tests.llm import corpus


@pytest.fixture
def odd_docs(spark):
    return corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )


@pytest.fixture
def no_docs(spark):
    return corpus.documents(spark, [])


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the slice size so that tasks split even small batches into many slices."""
    monkeypatch.setattr("balcao.llm.tasks.PIECE_BYTES", 2_000)
