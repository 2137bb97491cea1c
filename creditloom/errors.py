"""Exceptions raised for invalid job input."""


class InputError(Exception):
    """A job's input is invalid. The message identifies the input and the reason."""


class MissingInputError(InputError, FileNotFoundError):
    """A file or table is missing or was only partially written."""


class SchemaMismatchError(InputError, ValueError):
    """A file or table is missing columns declared in its stage's schema."""
