"""Exceptions that callers can handle."""


class ModelError(RuntimeError):
    """Raised when a model is missing, unreadable or incomplete."""


class OutputExistsError(FileExistsError):
    """Raised when output already exists at the target path."""


class TrainingDataError(ValueError):
    """Raised when a training set has too few rows for a class."""
