"""Literals and small numeric formulas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(**formulas: str) -> dict[str, Column]:
    """Named formulas in the form that ``DataFrame.withColumns`` takes."""
    return {name: expr(formula) for name, formula in formulas.items()}


def named(**formulas: str) -> list[Column]:
    """Named formulas in the form that ``select`` and ``agg`` take."""
    return [expr(f"{formula} AS `{name}`") for name, formula in formulas.items()]


def double(value: float) -> str:
    """A double literal. A bare ``0.5`` would be a decimal."""
    return f"{float(value)!r}D"


def literal(value: str | float | Mapping | Iterable) -> str:
    """A literal for a string or number, a struct for a mapping, or an array for any other collection."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return double(value)
    if isinstance(value, Mapping):
        return (
            "named_struct("
            + ", ".join(
                f"{literal(name)}, {literal(item)}" for name, item in value.items()
            )
            + ")"
        )
    if isinstance(value, Iterable):
        return "array(" + ", ".join(map(literal, value)) + ")"
    return str(value)


def finite(*values: str) -> str:
    """True if no value is null, NaN or infinite. Never null itself, so it can be negated."""
    return (
        "coalesce("
        + " AND ".join(f"abs({value}) < double('inf')" for value in values)
        + ", false)"
    )


def all_finite(array: str) -> str:
    """True if a float array holds no null, NaN or infinity. Uses no lambda, so it stays in generated code."""
    tests = " OR ".join(
        f"array_contains({array}, float('{bad}'))" for bad in ("nan", "inf", "-inf")
    )
    return f"coalesce(NOT ({tests}), false)"


def clamp(value: str, low: str | int, high: str | int) -> str:
    """The value limited to the range from ``low`` to ``high``."""
    return f"greatest({low}, least({high}, {value}))"


def truncate(value: str) -> str:
    """A double cut toward zero. Unlike a cast, this cannot overflow."""
    return f"({value} - mod({value}, 1D))"


def whole(value: str) -> str:
    """A double as an int, or null unless it is a whole number that fits."""
    return f"IF({value} = rint({value}), try_cast({value} AS INT), NULL)"


def ceil_div(value: str, divisor: str | int) -> str:
    """Whole-number division that rounds up."""
    return f"(({value} + {divisor} - 1) DIV {divisor})"


def inclusive_range(first: str | int, last: str) -> str:
    """The numbers from ``first`` to ``last``, or null if there are none. ``sequence`` alone would count down."""
    return f"IF({first} <= {last}, sequence({first}, {last}), NULL)"


def uniform(seed: int, *keys: str) -> str:
    """A number from 0 to 1 that looks random but is fixed by the seed and keys, so retried tasks agree."""
    return f"(shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 11) / {double(2**53)})"


def utc_date(timestamp: str) -> str:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
