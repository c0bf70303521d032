"""Parse the legacy CSV history from raw text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.evaluation import with_columns_no_pushdown
from tillstream.functions.times import parse_history_time
from tillstream.primitives.keyed import join_lookup
from tillstream.primitives.ordered import RunningAggregate, with_running_aggregates
from tillstream.session import materialize

_COLUMNS = schemas.CSV_HISTORY.names
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD_PATTERN = r"\A" + ",".join([f"(?:{_FIELD_PATTERN})"] * len(_COLUMNS)) + r"\z"
_QUOTED_CONTENT_PATTERN = r'\A(?:[^"]++|"")*+\z'
_AMOUNT_PATTERN = r"\A(?:-?inf|[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z"


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Add each ``csv_line``'s ``status`` (header, ok or malformed) and, if ok, its five values.

    Spark's CSV parser silently repairs broken quoting, which would accept truncated and
    concatenated lines. Lines are therefore validated against a strict regex.
    """
    line = F.col("csv_line")
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    tokenized = with_columns_no_pushdown(
        lines, cells=F.when(line.rlike(_RECORD_PATTERN), cells)
    )

    string_columns = {
        name: _unquote(F.get("cells", index)) for index, name in enumerate(_COLUMNS)
    }
    parsed = tokenized.withColumns(string_columns).withColumn(
        "structured_at", parse_history_time(F.col("structured_at"))
    )
    is_valid = F.isnotnull("structured_at") & (
        F.isnull("amount") | F.col("amount").rlike(_AMOUNT_PATTERN)
    )
    status = (
        F.when(line == ",".join(_COLUMNS), "header")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )

    is_ok = F.col("status") == "ok"
    typed_columns = [
        F.when(is_ok, F.col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in schemas.CSV_HISTORY
    ]
    return with_columns_no_pushdown(parsed, status=status).select(
        *lines.columns, "status", *typed_columns
    )


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble numbered lines into records: ``source``, the first ``line_no`` and ``csv_line``.

    A multiline record starts at a line with an odd number of quotes and ends at the next such
    line. If that span is not a valid record, its first line is emitted on its own and parsing
    resumes at the next line. A span is validated using at most four lines, so an unclosed quote
    never causes its lines to be collected.
    """
    quote_count = F.length("line") - F.length(F.replace("line", F.lit('"')))
    flagged = materialize(lines.withColumn("is_odd", quote_count % 2 == 1))
    prior_odd_count = RunningAggregate("sum", F.col("is_odd").cast("long"))
    counted = materialize(
        with_running_aggregates(
            flagged, ["source"], ["line_no"], seen=prior_odd_count
        ).fillna(0, "seen")
    )

    # Span n runs from a file's n-th odd-quote line to the next, so each such line is in two spans.
    span_keys = ["source", "stretch"]
    span_id = F.explode(
        F.sequence("seen", F.col("seen") + F.col("is_odd").cast("long"))
    )
    span_lines = counted.withColumn("stretch", span_id)
    valid_span_lines = materialize(
        join_lookup(span_lines, _select_valid_spans(span_lines), span_keys, "left_semi")
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_records = valid_span_lines.groupBy(*span_keys).agg(
        F.min("line_no"), F.array_join(sorted_lines["line"], "\n")
    )
    single_lines = counted.join(valid_span_lines, ["source", "line_no"], "left_anti")
    return single_lines.select(
        "source", "line_no", F.col("line").alias("csv_line")
    ).union(multiline_records.drop("stretch"))


def _select_valid_spans(span_lines: DataFrame) -> DataFrame:
    """Return the spans that are valid records and do not overlap an earlier selected span."""
    is_odd = F.col("is_odd")
    line = F.col("line")
    span_id = F.col("stretch")
    first_line = F.max(F.when(span_id > F.col("seen"), line))
    last_line = F.max(F.when(is_odd & (span_id == F.col("seen")), line))
    # An inner line may close one quoted id and open the next; with three ids, at most two can.
    boundary_line = F.when(
        ~is_odd & ~line.rlike(_QUOTED_CONTENT_PATTERN), F.struct("line_no", "line")
    )
    inner_lines = [
        F.min(boundary_line)["line"],
        F.when(F.count(boundary_line) > 1, F.max(boundary_line)["line"]),
    ]
    condensed_spans = span_lines.groupBy("source", "stretch").agg(
        F.concat_ws("\n", first_line, *inner_lines, last_line).alias("csv_line"),
        ((F.count_if(is_odd) == 2) & (F.count(boundary_line) <= 2)).alias(
            "is_outlined"
        ),
    )
    parsed = parse_history_lines(condensed_spans.filter("is_outlined"))
    valid_spans = materialize(
        parsed.filter("status = 'ok'").select("source", "stretch")
    )

    # Gaps and islands: consecutive valid spans share a line, so keep every other span per island.
    ranked = with_running_aggregates(
        valid_spans, ["source"], ["stretch"], earlier=RunningAggregate("sum", F.lit(1))
    )
    islands = materialize(ranked.withColumn("row", span_id - F.zeroifnull("earlier")))
    island_starts = islands.groupBy("source", "row").agg(
        F.min("stretch").alias("start")
    )
    return join_lookup(islands, island_starts, ["source", "row"]).filter(
        "(stretch - start) % 2 = 0"
    )


def _unquote(cell: Column) -> Column:
    """Unquote and unescape a CSV field, returning NULL if it is empty."""
    unescaped = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )
