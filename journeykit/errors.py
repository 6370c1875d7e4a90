"""Exceptions raised by journeykit jobs."""


class JourneyError(Exception):
    """Base class for all exceptions raised by this library."""


class MissingInputError(JourneyError):
    """Raised when an input file or table is missing or was not fully written."""


class DataError(JourneyError):
    """Raised when the data violates a constraint that must fail the job."""
