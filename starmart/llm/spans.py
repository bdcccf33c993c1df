"""SQL expression builders for text spans. Offsets are in code points, and end offsets are exclusive.

The expressions are evaluated per row, so they need no shuffle, and they scale almost linearly with the span count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.operators.columns import quote_name


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def text_sql(text_column: str) -> str:
    """Return SQL that reads a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8(string({quote_name(text_column)})), '')"


def prefix_scan_sql(values: str, combine_template: str) -> str:
    """Return SQL for an inclusive prefix scan over an integer array.

    ``combine_template`` must have two ``{}`` placeholders and 0 as its identity element. Each pass doubles the window
    that every element covers, because appending one element at a time would repeatedly copy the array.
    """
    combined = combine_template.format(
        "own", "coalesce(get(so_far, place - shiftleft(1, pass)), 0)"
    )
    passes = "sequence(0, int(log2(greatest(size(items), 1))))"
    merge_lambda = f"(so_far, pass) -> transform(so_far, (own, place) -> {combined})"
    return let("items", values, f"aggregate({passes}, items, {merge_lambda})")


def fixed_width_sql(text: str) -> str:
    """Return SQL that encodes text as UTF-32, so :func:`piece` can locate an offset without scanning."""
    return f"encode({text}, 'UTF-32')"


def piece(utf32_text: str, start: str, end: str) -> str:
    """Return SQL for the substring between two offsets. A byte order mark is prepended, as the decoder strips one."""
    return f"decode(concat(X'0000FEFF', substring({utf32_text}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))), 'UTF-32')"


def with_running_max_end(spans: str, body: str) -> str:
    """Bind ``reach[i]`` in ``body`` to the maximum end of the spans before index i. The last entry covers all spans."""
    return let(
        "reach",
        prefix_scan_sql(
            f"concat(array(0), transform({spans}, span -> span.end))",
            "greatest({}, {})",
        ),
        body,
    )


def redact(docs: DataFrame, spans: str, text_column: str) -> DataFrame:
    """Replace each span of the text with its kind in brackets, such as ``[EMAIL]``.

    ``spans`` is a SQL expression for an array of structs with ``start``, ``end`` and ``kind`` fields. Overlapping
    spans are merged and labeled by the earliest span, or the longest on ties. Text without spans is left unchanged,
    including nulls.
    """
    sorted_spans = f"sort_array(transform({spans}, span -> struct(span.start, -span.end, span.end, span.kind)))"
    prefix_and_label = (
        f"concat({piece('wide', 'reach[i]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = f"transform(hidden, (span, i) -> if(span.start < reach[i], '', {prefix_and_label}))"
    suffix = piece("wide", "reach[size(hidden)]", "int(length(wide) div 4)")
    concatenated = with_running_max_end(
        "hidden", f"concat(array_join({segments}, ''), {suffix})"
    )
    redacted = let("wide", fixed_width_sql(text_sql(text_column)), concatenated)
    result_sql = let(
        "hidden",
        sorted_spans,
        f"if(size(hidden) > 0, {redacted}, {quote_name(text_column)})",
    )
    return docs.withColumn(text_column, expr(result_sql))
