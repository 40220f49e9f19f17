"""Exceptions for errors that the user can fix, raised with actionable messages."""


class PatentloomError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SourceError(PatentloomError):
    """A source is missing, lacks a required column or is malformed."""


class DuplicateKeyError(PatentloomError):
    """A key that must be unique occurs more than once."""


class StorageError(PatentloomError):
    """A storage location is not configured, is not writable or is missing expected data."""


class ConflictError(StorageError):
    """Another job modified an output directory while this job was writing to it."""


class UnknownQueryError(PatentloomError):
    """No query has the requested name."""
