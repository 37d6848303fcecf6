"""Column expressions and business constants."""

from loadcurve.functions.constants import Defaults
from loadcurve.functions import columns

__all__ = ["Defaults", "columns"]
