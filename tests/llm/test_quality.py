import numpy as np
import pyarrow as pa

from vitalspark.llm.quality import fit_on_labels, isotonic, quality_score, scored_quality, text_statistics
from vitalspark.sources.tables import read_table


def auc(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    wins = (scores[labels == 1][:, None] > scores[labels == 0]).mean() + 0.5 * (scores[labels == 1][:, None] == scores[labels == 0]).mean()
    return wins


def test_held_out_accuracy(spark, data_root):
    rows = scored_quality(spark, f"{data_root}/sf0.1").join(read_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert auc([r.score for r in rows], [r.quality for r in rows]) > 0.97


def test_isotonic():
    x, y = isotonic(np.arange(5.0), np.array([0.0, 2, 1, 3, 3]), np.array([1.0, 2, 2, 3, 3]))
    assert np.allclose(y, [0, 0.75, 1]) or np.allclose(y, [0, 0.75, 1, 1])
    assert (np.diff(x) > 0).all()


def test_odd_rows(spark):
    assert np.isfinite(text_statistics(pa.array([None, b"", b"a", b"\xff" * 100_000]))).all()
    documents = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "a b", "x")], "doc_id long, text string, label string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for table, labels in ((documents, none), (documents, documents.selectExpr("doc_id", "1 AS quality")), (documents.limit(0), none)):
        model, _ = fit_on_labels(table, labels)
        scores = [r[0] for r in table.select(quality_score(model, table.text)).collect()]
        assert all(0 <= s <= 1 for s in scores) and len(scores) == table.count()
