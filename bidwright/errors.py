"""User-facing exceptions for missing or invalid job input."""


class MissingInputError(FileNotFoundError):
    """A job's input does not exist, or the job that writes it did not finish."""


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class NoTrainingRowsError(ValueError):
    """There are no labelled rows to train on."""


class TooManyValuesError(ValueError):
    """A bounded collection, such as a settings table, exceeds its size limit."""


class InvalidRowIdsError(ValueError):
    """Row ids used as a join key are missing or duplicated."""
