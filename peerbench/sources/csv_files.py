"""Read and write CSV files with headers, preserving field values exactly.

Spark's built-in reader assigns a whole file to one task in multiline mode, supports only one line
ending style per file and accepts unterminated quotes. This module instead reads files of any size
as lines, block by block, and reassembles only the multiline records.
Only their lines and the headers are shuffled.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote as unquote_uri

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerbench.functions.csv_text import (
    closes_quote,
    has_broken_quotes,
    opens_quote,
    split_fields,
    unquote,
)
from peerbench.operators.frames import compute_once, alias_columns, stack
from peerbench.operators.joins import broadcast_if_small, fits_broadcast
from peerbench.scratch import checkpoint

# Write options: escape quotes by doubling, allow quoted line breaks and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Without this, a NUL character before a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BLOCK_COLUMNS = ["file_path", "file_block_start", "file_block_length"]


class MalformedCsvError(ValueError):
    """Raised when a source file does not match the declared CSV format."""


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder as one CSV file per partition, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files, or folders of files, whose headers must match `schema` exactly.

    Each record ends at LF, CRLF or the end of the file, and empty lines are skipped. A field is
    quoted only if its first character is a quote. Empty fields are read as null.

    An invalid header or unterminated quote raises `MalformedCsvError` immediately. A record with
    the wrong number of fields, or with text after a closing quote, fails the job that reads it.
    """
    text_df = spark.read.text(paths, lineSep="\n")
    line = F.col("value")
    lines = text_df.select(
        *(f"_metadata.{name}" for name in _BLOCK_COLUMNS),
        F.monotonically_increasing_id().alias("serial"),
        line,
        (~line.isin("", "\r")).alias("is_filled"),
        opens_quote(line).alias("opens"),
        closes_quote(line).alias("closes"),
    )
    blocks = checkpoint(_scan_blocks(lines))
    _validate_headers(blocks, text_df.inputFiles(), schema.names)

    record = F.col("record")
    is_valid = (F.size("split") == len(schema)) & ~has_broken_quotes(record)
    parse_error = F.raise_error(
        F.concat(F.lit("Malformed CSV record in "), "file_path")
    )
    records = _assemble_records(_mark_inner_lines(lines, blocks), blocks, schema.names)
    validated = compute_once(
        records.withColumn("split", split_fields(record)),
        fields=F.when(is_valid, F.col("split")).otherwise(parse_error),
    )
    return validated.select(
        [
            unquote(F.col("fields")[index]).cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
    )


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote_uri(uri))


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's `starts_quoted` flag, `opened_before` count and `header`, if any.

    `opened_before` counts the multiline records that start in earlier blocks of the file.

    Whether a block starts inside a quoted field depends on the preceding blocks. The few lines that
    can open or close one are therefore evaluated for both initial states, and the preceding blocks
    determine which applies. These transitions are kept in `turns`, along with the block's
    `first_serial` and `last_serial`.
    """

    def apply_transitions(transitions: Column, starts_quoted: bool) -> Column:
        def update_state(state: Column, transition: Column) -> Column:
            quoted = F.when(state.quoted, ~transition.closes).otherwise(
                transition.opens
            )
            opened_count = state.opened + (quoted & ~state.quoted).cast("int")
            return F.struct(quoted.alias("quoted"), opened_count.alias("opened"))

        initial_state = F.struct(
            F.lit(starts_quoted).alias("quoted"), F.lit(0).alias("opened")
        )
        return F.aggregate(transitions, initial_state, update_state)

    transition = F.when(
        F.col("opens") | F.col("closes"), F.struct("serial", "opens", "closes")
    )
    transitions = F.sort_array(F.collect_list(transition))
    block_states = (
        lines.groupBy(_BLOCK_COLUMNS)
        .agg(
            apply_transitions(transitions, False).alias("if_plain"),
            apply_transitions(transitions, True).alias("if_quoted"),
            F.min_by("value", F.when(F.col("is_filled"), F.col("serial"))).alias(
                "first_line"
            ),
            transitions.alias("turns"),
            F.min("serial").alias("first_serial"),
            F.max("serial").alias("last_serial"),
        )
        .withColumns(
            {"opens": F.col("if_plain.quoted"), "closes": ~F.col("if_quoted.quoted")}
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    end_state = F.when(F.col("starts_quoted"), F.col("if_quoted")).otherwise(
        F.col("if_plain")
    )
    return _mark_quoted_starts(block_states, file_window, F.lit(False)).select(
        *_BLOCK_COLUMNS,
        "turns",
        "first_serial",
        "last_serial",
        "starts_quoted",
        (F.sum(end_state.opened).over(file_window) - end_state.opened).alias(
            "opened_before"
        ),
        F.when(F.count("first_line").over(file_window) == 1, F.col("first_line")).alias(
            "header"
        ),
        (end_state.quoted & F.lead("file_path").over(file_window).isNull()).alias(
            "is_cut_off"
        ),
    )


def _mark_quoted_starts(
    segments: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `starts_quoted` to each segment (line or block), based on the preceding segments.

    A segment that only `opens` or only `closes` sets the quote state. Doing both toggles it.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    closes = F.col("closes")
    is_reversed = F.col("is_reversed")
    base_state = F.last(
        F.when(opens != closes, opens != is_reversed), ignorenulls=True
    ).over(preceding)
    has_odd_toggles = F.count(F.when(opens & closes, 1)).over(preceding) % 2 == 1
    return segments.withColumn("is_reversed", has_odd_toggles).withColumn(
        "starts_quoted", F.coalesce(base_state, initial_state) != is_reversed
    )


def _validate_headers(blocks: DataFrame, files: list[str], columns: list[str]) -> None:
    header = _strip_line_ending(F.col("header"))
    names = F.transform(split_fields(header), unquote)
    is_valid = (names == F.lit(columns)) & ~has_broken_quotes(header)
    header_count, bad_header_file, unterminated_file = blocks.agg(
        F.count("header"),
        F.min(F.when(~is_valid, F.col("file_path"))),
        F.min(F.when(F.col("is_cut_off"), F.col("file_path"))),
    ).first()
    if bad_header_file:
        raise MalformedCsvError(
            f"{bad_header_file} must open with a line that names {', '.join(columns)}"
        )
    if unterminated_file:
        raise MalformedCsvError(f"{unterminated_file} has a quote that is never closed")
    if header_count < max(len(files), 1):
        raise MalformedCsvError(
            f"A file with the header {', '.join(columns)} is empty or missing"
        )


def _find_inner_line_ids(blocks: DataFrame) -> DataFrame:
    """Return the `serial` of each line inside a quoted field, between two quote transitions."""
    sentinel = F.struct(
        *alias_columns(
            {"serial": F.col("last_serial") + 1, "opens": False, "closes": False}
        )
    )
    transitions = blocks.select(
        *_BLOCK_COLUMNS,
        "first_serial",
        F.col("starts_quoted").alias("block_starts_quoted"),
        F.inline(F.concat("turns", F.array(sentinel))),
    )
    block_window = Window.partitionBy(_BLOCK_COLUMNS).orderBy("serial")
    return (
        _mark_quoted_starts(transitions, block_window, F.col("block_starts_quoted"))
        .withColumn(
            "start", F.coalesce(F.lag("serial").over(block_window) + 1, "first_serial")
        )
        .filter("starts_quoted AND start < serial")
        .select(F.explode(F.sequence("start", F.col("serial") - 1)).alias("serial"))
    )


def _mark_inner_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Flag every line in the middle of a quoted field as `may_be_inner`, allowing false positives.

    Line IDs change if Spark reassigns blocks to partitions, so lines are matched by content hash.
    If there are too many to broadcast, or the IDs have already changed, all lines are flagged.
    """
    inner_line_ids = checkpoint(
        _find_inner_line_ids(blocks).withColumn("is_inner", F.lit(True))
    )
    if inner_line_ids.isEmpty():
        return lines.withColumn("may_be_inner", F.lit(False))
    all_flagged = lines.withColumn("may_be_inner", F.lit(True))
    if not fits_broadcast(inner_line_ids):
        return all_flagged
    digest = F.xxhash64("value")
    rescanned_blocks = checkpoint(
        lines.join(F.broadcast(inner_line_ids), "serial", "left")
        .groupBy(_BLOCK_COLUMNS)
        .agg(
            F.min("serial").alias("first_serial"),
            F.collect_set(F.when(F.col("is_inner"), digest)).alias("digests"),
        )
    )
    if not blocks.join(
        rescanned_blocks, [*_BLOCK_COLUMNS, "first_serial"], "left_anti"
    ).isEmpty():
        return all_flagged
    digests = rescanned_blocks.select(F.explode("digests").alias("digest")).distinct()
    matched = lines.join(F.broadcast(digests), digest == F.col("digest"), "left")
    return matched.select(*lines.columns, F.isnotnull("digest").alias("may_be_inner"))


def _assemble_records(
    lines: DataFrame, blocks: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the text of each data `record` with its `file_path`.

    Only lines that could be a header or part of a multiline record are sorted to classify them.
    """
    block_states = blocks.select(
        *_BLOCK_COLUMNS,
        F.col("starts_quoted").alias("block_starts_quoted"),
        "opened_before",
        F.isnotnull("header").alias("has_header"),
    )
    enriched_lines = lines.join(
        broadcast_if_small(block_states), _BLOCK_COLUMNS, "left"
    )
    may_be_multiline = F.expr(
        "opens OR closes OR may_be_inner OR block_starts_quoted IS NULL"
    )
    is_ambiguous = may_be_multiline | _contains_column_names(columns)
    unknown_block_error = F.raise_error(
        "The CSV files or their blocks changed while they were read"
    )
    block_window = Window.partitionBy(_BLOCK_COLUMNS).orderBy("serial")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_quoted = F.col("starts_quoted")
    opens = F.col("opens")
    classified_lines = _mark_quoted_starts(
        enriched_lines.filter(is_ambiguous),
        block_window,
        F.coalesce("block_starts_quoted", unknown_block_error),
    ).withColumns(
        {
            "number": F.col("opened_before")
            + F.count_if(opens & ~starts_quoted).over(running_window),
            "is_data": ~F.col("has_header")
            | (F.count_if("is_filled").over(running_window) > 1),
        }
    )
    data_lines = classified_lines.filter("is_data")
    is_multiline = starts_quoted | opens
    fragments = F.sort_array(
        F.collect_list(F.struct("file_block_start", "serial", "value"))
    )
    multiline_df = (
        data_lines.filter(is_multiline)
        .groupBy("file_path", "number")
        .agg(F.array_join(fragments["value"], "\n").alias("value"))
    )
    single_line_df = data_lines.filter(F.col("is_filled") & ~is_multiline)
    fast_path_df = enriched_lines.filter(F.col("is_filled") & ~is_ambiguous)
    record = _strip_line_ending(F.col("value")).alias("record")
    return stack(
        df.select("file_path", record)
        for df in (fast_path_df, single_line_df, multiline_df)
    )


def _contains_column_names(columns: list[str]) -> Column:
    """Check whether a line contains every column name, regardless of quote escaping."""
    contains_all = F.lit(True)
    for fragment in '"'.join(columns).split('"'):
        contains_all &= F.col("value").contains(fragment)
    return contains_all


def _strip_line_ending(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
