from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from vitalspark.llm import benchmark_overlap, near_copies
from vitalspark.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stages(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    given = read_table(spark, folder, "documents")
    got = run(spark, folder)
    assert got.columns == [*given.columns, "shard"]
    ids = Counter(r.doc_id for r in got.collect())
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    assert not [i for i in ids if labels.get(i) == 0]
    once = got.dropDuplicates(["doc_id"])
    assert near_copies.link_copies(once).where("NOT kept").count() == 0
    assert benchmark_overlap.find_overlap(once, read_table(spark, folder, "benchmark")).where("contaminated").count() == 0
    assert 0.5 * given.count() < len(ids) < given.count() and 1 < max(ids.values()) < 4


def test_no_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() == 0
