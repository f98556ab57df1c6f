"""Version history, feed updates, population make-up, yearly growth and saved models, on made-up rows."""

import datetime as dt

import pytest

from feedkit import  page
from regiopanel.plans import  modelling
from regiopanel.schemas import MODEL_FEATURE_AREAS, MODEL_FEATURES, MODEL_NAMES
from regiopanel.sources.tables import WHAT_IF_COLUMNS

TOTALS = ("T001038", "10000", "T001019")


def day(n):
    return dt.datetime(2024, 2, n)


def entry(i, value, region="GM0001", sex="T001038"):
    return {"ID": i, "Geslacht": sex, "Leeftijd": "10000", "BurgerlijkeStaat": "T001019", "RegioS": region, "Perioden": "2000JJ00",
            "BevolkingOp1Januari_1": value, "GemiddeldeBevolking_2": None}


def test_saved_models_answer_every_request_in_range(spark, scratch_dir):
    train = spark.createDataFrame([(*(float((i * k) % 7) / 7 for k in range(1, 8)), i / 10) for i in range(12)],
                                  ", ".join(f"{c} double" for c in (*MODEL_FEATURES, "label")))
    assert modelling.saved_models(spark, scratch_dir) is None
    models = {n: modelling.FITTERS[n](train, MODEL_FEATURES, "label") for n in MODEL_NAMES if n != "SVM"}
    models["SVM"] = models["LinearRegression"]
    modelling.save_models(models, spark, scratch_dir)
    kinds = ", ".join(f"{c} double" if c in MODEL_FEATURE_AREAS else f"{c} {'bigint' if c == 'request_id' else 'string'}" for c in WHAT_IF_COLUMNS)
    asked = spark.createDataFrame([(1, None, "SVM", *[1.0] * 7), (1, None, "SVM", *[1.0] * 7), (2, None, None, *[-1.0] * 7), (3, None, "SVM", *[0.0] * 6, 1.1),
                                   (4, None, "SVM", *[0.0] * 6, None), (5, None, "SVM", *[0.0] * 6, float("nan"))], kinds)
    got = modelling.score_with_every_model(modelling.saved_models(spark, scratch_dir), asked).collect()
    assert sorted((r.request_id, r.model_name) for r in got) == sorted((i, n) for i in (1, 2) for n in MODEL_NAMES)
    assert [(r.request_id, r.model_name) for r in got if r.requested] == [(1, "SVM")]
