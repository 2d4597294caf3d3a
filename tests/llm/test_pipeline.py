"""The corpus pipeline over the small test tables and over odd rows."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_columns_and_take_effect(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = read_table(spark, path, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, path), name.split()[0])
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0
    assert not docs.where(F.contains("text", F.lit("@mail"))).count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
