"""Tests for target encoding of categorical levels."""

import numpy as np
import pytest

from bidwright.model import boosting
from bidwright.model.boosting import Encoder
from bidwright.model.roles import FeatureRoles

LABEL = "value_per_click"
SHOPS = FeatureRoles(("shop",), ())


def make_shop_df(spark):
    label_expr = f"if(id % 300 = 5 or id % 7 = 0, null, sqrt(id)) as {LABEL}"
    return spark.range(3000).selectExpr(
        "id as row_id", "string(id % 300) as shop", label_expr
    )


def test_target_encoding_computes_smoothed_out_of_fold_means_with_one_sum_aggregate(
    spark, monkeypatch
):
    original_per_level = boosting.per_level
    sum_counts = []

    def spy_per_level(df, columns, *aggregates, **options):
        sum_counts.extend(str(aggregate).count("sum(") for aggregate in aggregates)
        return original_per_level(df, columns, *aggregates, **options)

    monkeypatch.setattr(boosting, "per_level", spy_per_level)
    df = make_shop_df(spark)
    levels = {
        row.level: row for row in Encoder.fit(df, LABEL, SHOPS).levels.table.collect()
    }
    labelled_pdf = (
        df.selectExpr("*", "pmod(xxhash64(row_id), 5) as fold").dropna().toPandas()
    )
    for shop in ("0", "5", "17"):
        expected = []
        for out_of_fold in (
            labelled_pdf[labelled_pdf.fold != fold] for fold in range(6)
        ):
            residuals = (
                out_of_fold[LABEL][out_of_fold.shop == shop] - out_of_fold[LABEL].mean()
            )
            expected.append(np.sum(residuals) / (len(residuals) + 20))
        assert (levels[shop].n_rows, levels[shop].code) == (10, pytest.approx(expected))
    assert sum(sum_counts) == 1
