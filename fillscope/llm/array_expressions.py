"""Spark SQL expression builders for per-row array operations in near-linear time."""


def let_binding(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``body`` with ``name`` bound to ``value``.

    The value is evaluated once. If it were a column, Spark might inline it into a lambda in the
    body and re-evaluate it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(operator: str, numbers: str) -> str:
    """Build an inclusive prefix scan of non-negative ``numbers`` using ``+`` or ``greatest``.

    Appending one element at a time would copy the result on every append. Instead, each step
    doubles the window that every element covers.
    """
    lagged_expr = "coalesce(get(so_far, place - shiftleft(1, step)), 0)"
    merge_expr = (
        f"transform(so_far, (number, place) -> `{operator}`(number, {lagged_expr}))"
    )
    steps_expr = "sequence(0, int(log2(size(numbers) + 1)))"
    return let_binding(
        "numbers",
        numbers,
        f"aggregate({steps_expr}, numbers, (so_far, step) -> {merge_expr})",
    )


def encode_fixed_width(text: str) -> str:
    """Encode text as UTF-32 (four bytes per code point) for :func:`fixed_width_substring`."""
    return f"encode({text}, 'UTF-32')"


def fixed_width_substring(encoded: str, start: str, end: str) -> str:
    """Extract code points ``[start, end)``, zero-based, from :func:`encode_fixed_width` output.

    Unlike ``substring`` on a string, this does not scan the preceding characters.
    """
    slice_expr = f"substring({encoded}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    # Prepend a byte order mark because the decoder consumes a leading one.
    return f"decode(X'0000FEFF' || {slice_expr}, 'UTF-32')"
