"""Tests that generated methods for wide rows stay within the JVM's JIT limit in any session."""

import pytest

from bidwright.model.boosting import Encoder
from bidwright.model.roles import FeatureRoles

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_training_sets_huge_method_limit_unless_already_configured(
    spark, chosen, expected
):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_SETTING)
    if chosen:
        session.conf.set(HUGE_METHOD_LIMIT_SETTING, chosen)
    df = session.range(10).selectExpr("id as size", "sqrt(id) as label")
    Encoder.fit(df, "label", FeatureRoles((), ("size",)))
    assert session.conf.get(HUGE_METHOD_LIMIT_SETTING) == expected
