"""Exceptions raised when a job cannot process its input."""


class InputError(ValueError):
    """Base class for errors caused by invalid input."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""


class EmptyInputError(InputError):
    """No rows remain after cleaning for training, calibration or scoring."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within the maximum number of iterations."""
