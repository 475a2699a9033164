"""Decode HTML character references on executors without raising on any input."""

import html
import re
import sys

from pyspark import cloudpickle

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Truncate long references: eight digits already exceed the Unicode range, and int() raises on a few thousand digits.
_LONG_NUMERIC_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def unescape(text: str) -> str:
    """Decode named and numeric character references. Invalid code points become U+FFFD."""
    return (
        html.unescape(_LONG_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
