"""Disk use of operators that work in steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from eddy.llm import ngram_jaccard
from eddy.session import CLEANUP_CONF


def test_steps_of_near_duplicates_free_their_shuffles(spark, monkeypatch):
    before, seen, components = spark.conf.get(CLEANUP_CONF, "false"), [], ngram_jaccard.connected_components
    monkeypatch.setattr(ngram_jaccard, "connected_components", lambda links: seen.append(spark.conf.get(CLEANUP_CONF)) or components(links))
    docs = spark.range(6).select(F.col("id").alias("doc_id"), F.lit("one text for all of them").alias("text"))
    groups = ngram_jaccard.similar_documents(docs)
    assert seen == ["true", "true"]
    assert spark.conf.get(CLEANUP_CONF, "false") == before
    # The result can be computed again.
    assert [sorted(r.component_id for r in groups.collect()) for _ in range(2)] == [[0] * 6] * 2
