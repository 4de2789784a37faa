"""SQL expression builders for per-row array operations."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. The value is computed once, and only if this expression is evaluated."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(array_expr: str, combine: str) -> str:
    """Build an inclusive prefix scan over an array, where ``combine`` is a template such as ``{} + {}``.

    Doubling the stride on each pass takes O(n log n) steps; appending to an array in a fold would take O(n^2).
    """
    passes = "sequence(0, int(log2(greatest(1, size(_numbers)))))"
    combine_expr = combine.format("_value", "_so_far[_at - shiftleft(1, _pass)]")
    pass_expr = f"transform(_so_far, (_value, _at) -> IF(_at < shiftleft(1, _pass), _value, {combine_expr}))"
    return let(
        "_numbers",
        array_expr,
        f"aggregate({passes}, _numbers, (_so_far, _pass) -> {pass_expr})",
    )
