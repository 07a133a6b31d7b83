"""SQL expression builders for text spans. Offsets are zero-based code points, and end offsets are exclusive.

Every expression operates within a single row, so none needs a shuffle, and none is quadratic in the text length.
"""

from rainfare.functions.expressions import literal

CONTEXT_CHARS = 32

_BYTE_ORDER_MARK = "X'0000FEFF'"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark would otherwise recompute it inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(numbers: str, combine: str) -> str:
    """Return SQL for a prefix scan of non-negative integers, computed by recursive doubling.

    ``combine`` is a SQL template for the binary operator, with operands ``{0}`` and ``{1}``.
    """
    combined = combine.format(
        "total", "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    )
    steps = "sequence(0, int(log2(greatest(size(numbers), 1))))"
    body = f"aggregate({steps}, numbers, (totals, step) -> transform(totals, (total, place) -> {combined}))"
    return let("numbers", numbers, body)


def regex_spans_sql(text: str, pattern: str, kind: str) -> str:
    """Return SQL for the leftmost non-overlapping matches of ``pattern``.

    Each match is a struct of ``kind``, ``start``, ``end``, ``value`` and the context ``before`` and ``after`` it.
    """
    match = (
        f"struct({literal(kind)} AS kind, ends[i] - length(hit) AS start, ends[i] AS end, hit AS value, "
        f"right(gaps[i], {CONTEXT_CHARS}) AS before, left(gaps[i + 1], {CONTEXT_CHARS}) AS after)"
    )
    end_offsets = prefix_scan_sql(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{0} + {1}"
    )
    gaps = f"if(size(hits) > 0, split({text}, {literal(pattern)}, -1), NULL)"
    body = let(
        "gaps", gaps, let("ends", end_offsets, f"transform(hits, (hit, i) -> {match})")
    )
    return let("hits", f"regexp_extract_all({text}, {literal(pattern)}, 0)", body)


def digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]+', '')"


def luhn_sum_sql(text: str) -> str:
    """Return SQL for the Luhn sum of the digits in ``text``, which is a multiple of 10 for a valid card number."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]"
    reversed_digits = f"regexp_extract_all(reverse({text}), '[0-9]', 0)"
    values = f"transform({reversed_digits}, (digit, k) -> if(k % 2 = 0, int(digit), {doubled}))"
    return f"aggregate({values}, 0, (so_far, addend) -> so_far + addend)"


def outermost_spans_sql(spans: str) -> str:
    """Return SQL that drops nested spans and sorts the rest by start. For identical offsets, the first span is kept."""
    sorted_spans = f"sort_array(transform({spans}, (span, i) -> struct(span.start, -span.end, i, span AS span))).span"
    running_max_end = prefix_scan_sql("ordered.end", "greatest({0}, {1})")
    body = let(
        "reach",
        running_max_end,
        "filter(ordered, (span, i) -> span.end > coalesce(get(reach, i - 1), 0))",
    )
    return let("ordered", sorted_spans, body)


def mask_spans_sql(text: str, spans: str) -> str:
    """Return SQL that replaces each span in ``text`` with its kind in brackets, such as ``[EMAIL]``.

    The text is sliced as UTF-32, whose fixed width avoids scanning from the start to locate a code point.
    """

    def slice_sql(start: str, end: str) -> str:
        return f"decode(concat({_BYTE_ORDER_MARK}, substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    preceding_text = slice_sql("coalesce(get(cuts, i - 1).end, 0)", "cut.start")
    masked_segments = f"array_join(transform(cuts, (cut, i) -> concat({preceding_text}, '[', upper(cut.kind), ']')), '')"
    trailing_text = slice_sql("element_at(cuts, -1).end", f"length({text})")
    body = let(
        "wide",
        f"encode({text}, 'UTF-32')",
        f"concat({masked_segments}, {trailing_text})",
    )
    return let(
        "cuts", outermost_spans_sql(spans), f"if(size(cuts) = 0, {text}, {body})"
    )
