"""Saved models and published versions."""

import numpy as np
import pytest
from kardia.plans import  scoring
from kardia.plans.common import catalog


def test_deliveries_are_scored_once_each(spark, sf0001):
    found = scoring.saved_model_score_deliveries(spark, sf0001).toPandas()
    assert len(found) and found["response_id"].is_unique and found["score"].dropna().between(0, 1).all()
    assert ((found["score"] > 0.5) == (found["prediction"] == 1)).all()
