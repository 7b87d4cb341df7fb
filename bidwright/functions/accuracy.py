"""Regression metrics as aggregate expressions. Label and prediction must both be non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.functions.columns import Operand, column


def mean_absolute_error(label: Operand, prediction: Operand) -> Column:
    """Return the mean absolute difference between prediction and label."""
    return F.avg(F.abs(column(prediction) - column(label)))


def bias(label: Operand, prediction: Operand) -> Column:
    """Return the mean signed error, which is positive when the model overpredicts."""
    return F.avg(column(prediction) - column(label))


def r_squared(label: Operand, prediction: Operand) -> Column:
    """Return the fraction of label variance explained by the predictions.

    The result is null for fewer than two rows. A constant label has zero variance, so a perfect
    fit scores 1 and any other fit 0.
    """
    label = column(label)
    error = column(prediction) - label
    return (
        F.when(F.count(label) < 2, None)
        .when(F.min(label) == F.max(label), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1.0 - F.try_divide(F.avg(error * error), F.var_pop(label)))
    )
