"""Exceptions raised for invalid data, as opposed to invalid arguments."""


class MalformedRowError(ValueError):
    """A row could not be parsed in strict mode. The message includes the row."""


class IntegrityError(RuntimeError):
    """A graph violates a constraint that a job guarantees, such as unique ids or existing endpoints."""


class SchemaError(ValueError):
    """A table declaration or a header does not describe a valid part of a property graph."""
