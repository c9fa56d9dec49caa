"""User-facing exceptions for invalid input data."""


class InputError(ValueError):
    """A file or table does not match the documented format or schema."""


class TrainingDataError(ValueError):
    """The training data is insufficient or unsuitable for the requested model."""
