"""Helpers for building row-level Spark SQL expressions."""


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(array_name: str, combine_template: str) -> str:
    """Build an inclusive prefix scan over the array named ``array_name``.

    ``combine_template`` must be an associative operation with two ``{}`` operand placeholders. The
    stride doubles at each step, so the scan is O(n log n); appending n times would be O(n^2).
    """
    stride = "shiftleft(1, step)"
    combined = combine_template.format(f"scanned[at - {stride}]", "element")
    return f"""aggregate(
        sequence(0, int(log2(size({array_name}) + 1))), {array_name},
        (scanned, step) -> transform(
            scanned, (element, at) -> IF(at >= {stride}, {combined}, element)))"""
