import math

import numpy as np
import pytest

from tests.conftest import assert_same
from vitalspark.plans.drift import message_drift_report
from vitalspark.plans.patients import LATEST_PATIENT_RISK_SQL, latest_patient_risk
from vitalspark.plans.retraining import retrain_on_all_labels, tune_numeric_logreg
from vitalspark.spec import RECORD_FIELDS


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_latest_patient_risk(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(latest_patient_risk(spark, folder), folder, LATEST_PATIENT_RISK_SQL)


def test_tuning(spark, sf01):
    rows = tune_numeric_logreg(spark, sf01).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == 4 and len(best) == 1
    assert best[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert best[0].test_accuracy >= 0.6 and all(r.test_accuracy is None for r in rows if not r.is_best)


def test_retraining(spark, sf01):
    rows = {r.model: r for r in retrain_on_all_labels(spark, sf01).collect()}
    records, everything = rows["records"], rows["all"]
    assert records.n_records == everything.n_records > 0 and (records.n_lines, records.n_messages) == (0, 0)
    assert everything.n_lines > 0 and everything.n_messages > 0
    assert records.n_test == everything.n_test and min(records.accuracy, everything.accuracy) >= 0.68
    assert everything.is_saved == (everything.accuracy >= records.accuracy) != records.is_saved
