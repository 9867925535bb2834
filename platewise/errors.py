"""Exceptions raised for expected job failures."""


class PlatewiseError(Exception):
    """Base class for all platewise errors."""


class DataQualityError(PlatewiseError):
    """A strict check found records that a non-strict run would have quarantined or merged."""


class ModelNotFoundError(PlatewiseError):
    """The registry is readable but does not contain the requested version or alias."""


class MissingClassError(PlatewiseError):
    """The training data contains no called strikes or no called balls."""


class SizeLimitError(PlatewiseError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""
