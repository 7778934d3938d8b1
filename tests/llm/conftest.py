"""Edge-case corpus fixtures that every operator must handle."""

import pickle

import pytest
from pyspark import SparkContext

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus_df
from tests.support import override_spark_conf
from touchloom.llm import corpus as corpus_module


@pytest.fixture(autouse=True)
def broadcasts_are_plain_data(monkeypatch):
    """Reject broadcasts that reference the library, which local workers can import but cluster executors may lack."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert b"touchloom" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture
def odd(spark):
    """Corpus with null and duplicate ids, null, blank and long texts, duplicate rows, and conflicting column names."""
    return make_corpus_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)


@pytest.fixture
def empty(spark):
    return make_corpus_df(spark, [])


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force the code paths used when every lookup table is too large to broadcast."""
    monkeypatch.setattr(corpus_module, "BROADCAST_BYTES", -1)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
