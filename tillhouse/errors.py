"""Exceptions raised by Tillhouse jobs."""


class TillhouseError(Exception):
    """Base class for all errors the library raises explicitly."""


class SchemaError(TillhouseError):
    """Columns are missing, are out of order or do not match their declared types."""


class MissingInputError(TillhouseError):
    """An input does not exist or has fewer rows than the job requires."""


class PartitionFilterError(TillhouseError):
    """A partitioned table was read without both a start and an end date."""


class CheckFailedError(TillhouseError):
    """Written data failed a data quality check."""


class ConcurrentWriteError(TillhouseError):
    """Another writer modified the table during this write."""
