"""Parse CSV records into string cells, using the same rules regardless of file size.

Spark's built-in reader has two inconsistent modes. The default mode splits files but ends a record at a quoted line
break; multiline mode preserves those, but supports only one line ending. This module reads files as lines, which is
always splittable, and reassembles multiline records where needed.
"""

from __future__ import annotations

import codecs
import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    element_at,
    explode,
    format_string,
    is_valid_utf8,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from cohortloom.errors import SpecError
from cohortloom.sources.listing import file_position

_QUOTED_CELL_PATTERN = '"(?:[^"]++|"")*+"'
_HIGH_BYTES = bytes(range(128, 256))


def read_records(
    spark: SparkSession,
    path: str,
    *,
    delimiter: str,
    encoding: str,
    multiline: bool,
    short_rows: bool,
) -> tuple[list[str], DataFrame]:
    """Return the header and a DataFrame with each record's raw ``cells`` and ``FILE_ORDER``.

    A first pass validates each file's header and encoding, and detects line breaks in cells. Lines are shuffled by
    file block only if it finds such line breaks or a line that repeats the header.
    """
    if len(delimiter) != 1:
        raise SpecError(f"The CSV delimiter must be one character, not {delimiter!r}")
    sep_regex = rf"\x{{{ord(delimiter):x}}}"
    line = col("line")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        _decode_line(col("value"), encoding).alias("line"),
    )
    is_nonblank = btrim(line, lit(" \t\r")) != ""
    first_row = lines_df.filter(is_nonblank).first()
    if first_row is None:
        raise SpecError(f"{path} holds no CSV header")
    header = next(csv.reader([first_row.line], delimiter=delimiter))
    matches_header = replace(_strip_carriage_return(line), lit('"')) == delimiter.join(
        header
    ).replace('"', "")

    block_stats_df = (
        lines_df.filter(is_nonblank)
        .groupBy("file", "block")
        .agg(
            min_by(matches_header, "row").alias("headed"),
            count_if(matches_header | _ends_inside_quotes(line, sep_regex)).alias(
                "special"
            ),
        )
    )
    is_first_block = col("block") == 0
    checks = F.min(when(is_first_block & ~col("headed"), col("file"))), bool_or(
        col("special") > is_first_block.cast("int")
    )
    mismatched_file, needs_ordering = block_stats_df.agg(*checks).first()
    if mismatched_file:
        raise SpecError(f"{mismatched_file} does not start with the header {header}")

    if needs_ordering:
        is_header = (
            is_first_block
            & matches_header
            & (
                count_if(matches_header).over(
                    _cumulative_window("row", "file", "block")
                )
                == 1
            )
        )
        body_df = lines_df.withColumn("is_header", is_header).filter(~col("is_header"))
        records_df = _join_lines(body_df, lines_df, sep_regex) if multiline else body_df
    else:
        records_df = lines_df.filter(~matches_header)
    # Use a generator (explode) so Spark does not re-split the record for each filter on its cells.
    parsed_df = records_df.filter(is_nonblank).select(
        "*",
        explode(
            array(_split_record(_strip_carriage_return(line), delimiter, sep_regex))
        ),
    )
    num_cells = size("col")
    has_valid_length = (
        num_cells <= len(header) if short_rows else num_cells == len(header)
    )
    error_msg = format_string(
        f"%s has a record of %d cells, but {len(header)} in its header",
        "file",
        num_cells,
    )
    valid_df = parsed_df.filter(
        when(has_valid_length, True).otherwise(raise_error(error_msg))
    )
    return header, valid_df.select(
        col("col").alias("cells"), file_position(*map(col, ("file", "block", "row")))
    )


def unquote_cell(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. An unquoted empty cell becomes null."""
    unquoted = replace(
        regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).when(cell != "", cell)


def _decode_line(raw: Column, encoding: str) -> Column:
    """Decode a line and raise on invalid bytes, since Spark's text reader does not validate them."""
    decode_error = raise_error(
        concat(col("_metadata.file_path"), lit(f" holds bytes that are not {encoding}"))
    )
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return when(is_valid_utf8(raw), raw).otherwise(decode_error)
    latin1_chars = _HIGH_BYTES.decode("latin-1")
    target_chars = _HIGH_BYTES.decode(encoding, errors="replace")
    if (
        len(target_chars) != len(latin1_chars)
        or b'",\n'.decode(encoding, errors="replace") != '",\n'
    ):
        raise SpecError(
            f"CSV files must be in UTF-8 or a one-byte extension of ASCII, not {encoding}"
        )
    text = decode(raw.cast("binary"), "ISO-8859-1")
    undefined = "".join(
        byte
        for byte, character in zip(latin1_chars, target_chars, strict=True)
        if character == "�"
    )
    return when(text.rlike(f"[{undefined}�]"), decode_error).otherwise(
        translate(text, latin1_chars, target_chars)
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _cell_pattern(sep_regex: str) -> str:
    """Build the regex for one cell. Only a leading quote starts quoting; others are literal, as in ``a 5" plate``."""
    return f'(?:{_QUOTED_CELL_PATTERN}|(?!"))[^{sep_regex}]*+'


def _ends_inside_quotes(line: Column, sep_regex: str) -> Column:
    """Return whether a line ends inside a quoted cell, assuming it starts a record."""
    cell_pattern = _cell_pattern(sep_regex)
    return line.contains('"') & ~line.rlike(
        rf"\A{cell_pattern}(?:{sep_regex}{cell_pattern})*+\z"
    )


def _split_record(record: Column, delimiter: str, sep_regex: str) -> Column:
    unclosed_error = raise_error(
        concat("file", lit(" has a quoted cell that is never closed"))
    )
    cell_pattern = lit(rf"\G({_cell_pattern(sep_regex)}){sep_regex}")
    # Java's split bypasses the regex engine if the pattern is a single character, optionally backslash-escaped.
    plain_cells = split(record, delimiter if delimiter.isalnum() else f"\\{delimiter}")
    quoted_cells = regexp_extract_all(concat(record, lit(delimiter)), cell_pattern)
    return (
        when(~record.contains('"'), plain_cells)
        .when(_ends_inside_quotes(record, sep_regex), unclosed_error)
        .otherwise(quoted_cells)
    )


def _cumulative_window(order_col: str, *partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition over ``window``.

    ``opens`` and ``stays`` indicate whether a row ends inside quotes when it starts outside or inside, respectively.
    A row where they are equal resets the state to that value; a row with only ``opens`` set toggles it.
    """
    opens = col("opens")
    stays = col("stays")
    flips = col("flips")
    last_reset = last(
        when(opens == stays, opens.cast("int") + flips), ignorenulls=True
    ).over(window)
    end_states = {
        name: (coalesce(last_reset, lit(start)) + flips) % 2 == 1
        for start, name in enumerate(["opens", "stays"])
    }
    return transitions_df.withColumn(
        "flips", count_if(opens & ~stays).over(window)
    ).withColumns(end_states)


def _join_lines(body_df: DataFrame, lines_df: DataFrame, sep_regex: str) -> DataFrame:
    """Reassemble lines into one row per record, tracking whether each file block starts inside a quoted cell."""
    line = col("line")
    block_window = _cumulative_window("row", "file", "block")
    stays_quoted = ~line.contains('"') | _ends_inside_quotes(
        concat(lit('"'), line), sep_regex
    )
    transitions = {"opens": _ends_inside_quotes(line, sep_regex), "stays": stays_quoted}

    transition_row = (
        when(col("opens") | ~col("stays"), col("row")).otherwise(-1).alias("row")
    )
    states_df = _propagate_quote_state(
        lines_df.withColumns(transitions)
        .select("file", "block", transition_row, *transitions)
        .distinct(),
        block_window,
    )
    blocks_df = states_df.groupBy("file", "block").agg(
        *(max_by(name, "row").alias(name) for name in transitions)
    )
    starts_quoted = lag("opens", default=False).over(
        Window.partitionBy("file").orderBy("block")
    )
    start_states_df = _propagate_quote_state(
        blocks_df, _cumulative_window("block", "file")
    ).select("file", "block", starts_quoted.alias("entered"))

    is_continuation = coalesce(
        lag("inside").over(Window.partitionBy("file", "block").orderBy("row")),
        "entered",
    )
    flagged_df = (
        _propagate_quote_state(body_df.withColumns(transitions), block_window)
        .join(start_states_df, ["file", "block"], "left")
        .withColumn(
            "inside", when(col("entered"), col("stays")).otherwise(col("opens"))
        )
        .withColumn("continues", is_continuation)
        .select("file", "block", "row", "line", "inside", "continues")
    )

    def merge_fragments(fragments_df: DataFrame, *partition_cols: str) -> DataFrame:
        record_number = count_if(~col("continues")).over(
            _cumulative_window("place", *partition_cols)
        )
        sorted_fragments = sort_array(
            collect_list(struct("block", "row", "line", "inside", "continues"))
        )
        numbered_df = fragments_df.withColumn(
            "place", struct("block", "row")
        ).withColumn("number", record_number)
        return (
            numbered_df.groupBy(*partition_cols, "number")
            .agg(sorted_fragments.alias("parts"))
            .select(
                "file",
                *(
                    col("parts")[0][name].alias(name)
                    for name in ("block", "row", "continues")
                ),
                array_join("parts.line", "\n").alias("line"),
                element_at("parts.inside", -1).alias("inside"),
            )
        )

    is_fragment = col("inside") | col("continues")
    # After merging within blocks, only records that span a block boundary share a "lane" partition key (null).
    block_merged_df = merge_fragments(
        flagged_df.filter(is_fragment), "file", "block"
    ).withColumn("lane", when(~is_fragment, col("row")))
    return flagged_df.filter(~is_fragment).unionByName(
        merge_fragments(block_merged_df, "file", "lane")
    )
