"""Find record boundaries in parallel in large CSV files that may contain multiline fields.

A task that starts mid-file cannot tell whether it is inside a quoted field, so each range of lines
is evaluated for both initial states: ``opens`` is true if it ends inside quotes when starting
outside, and ``stays`` is true if it ends inside quotes when starting inside. Propagating these two
flags across a file's splits determines where the first record of each split begins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterhouse.sources.scratch import materialize

# A quote opens a quoted field only at the start of the field. In unquoted text it is a literal.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_lines(spark: SparkSession, globs: Sequence[str], line_sep: str) -> DataFrame:
    """Read each line as ``line_text``, with its file ``uri`` and split ``offset``.

    A line feed always terminates a line. ``other_end`` flags lines that lack the carriage return
    expected by ``line_sep``.
    """
    value = F.col("value")
    if line_sep == "\r":
        value = F.explode(F.split(F.concat(value, F.lit("\r")), "\n"))
    lines_df = spark.read.text(
        list(globs), lineSep=line_sep[-1], recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("offset"),
        value.alias("line_text"),
    )
    if line_sep == "\n":
        return lines_df.withColumn("other_end", F.lit(False))
    flagged_df = lines_df.withColumn("other_end", ~F.col("line_text").endswith("\r"))
    return flagged_df.withColumn(
        "line_text", F.regexp_replace("line_text", r"\r\z", "")
    )


def find_irregular_files(lines_df: DataFrame) -> set[str]:
    """Return the URIs of files that Spark's CSV reader might misparse in single-line mode.

    That mode ends a record at any line separator, even in quotes, and skips whitespace-only lines.
    """
    text = F.col("line_text")
    has_irregular_ending = (
        _ends_in_quotes(text) | text.contains("\r") | F.col("other_end")
    )
    irregular_df = lines_df.filter(
        has_irregular_ending | text.rlike(r"\A[\x00-\x20]++\z")
    )
    return {row.uri for row in irregular_df.select("uri").distinct().collect()}


def reassemble_records(lines_df: DataFrame) -> tuple[DataFrame, set[str]]:
    """Return the non-header records as ``uri`` and ``line_text``, and the URIs of malformed files.

    Files with an unterminated quote, or mixed line separators outside quotes, are malformed and
    excluded. For all other files, one task assembles the records that start in each split.
    """
    text = F.col("line_text")
    # Materialize first so that every downstream step sees the same splits and line positions.
    lines_df = materialize(
        lines_df.select(
            "*",
            F.monotonically_increasing_id().alias("position"),
            _ends_in_quotes(text).alias("opens"),
            _ends_in_quotes(F.concat(F.lit('"'), text)).alias("stays"),
        )
    )
    splits_df = materialize(_describe_splits(lines_df))
    malformed_df = splits_df.filter("malformed").select("uri").distinct()
    valid_splits_df = splits_df.join(malformed_df, "uri", "left_anti")

    owner = F.when(F.col("position") > F.col("cut"), F.col("split")).otherwise(
        F.col("earlier")
    )
    assigned_df = lines_df.join(
        F.broadcast(valid_splits_df), ["uri", "offset"]
    ).withColumn("owner", owner)
    owner_window = Window.partitionBy("owner").orderBy("split", "position")
    state_df = _propagate_quote_state(
        assigned_df.repartitionById(splits_df.count(), "owner"), owner_window
    )
    flagged_df = state_df.withColumn(
        "goes_on", F.lag("opens", 1, False).over(owner_window)
    )
    record_start = F.last(F.when(~F.col("goes_on"), F.col("position")), True).over(
        owner_window
    )
    is_data = "record != header AND (goes_on OR line_text != '')"
    data_lines_df = flagged_df.withColumn("record", record_start).filter(is_data)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "position", "line_text"))
    )
    records_df = data_lines_df.groupBy("owner", "record").agg(
        F.array_join(sorted_lines["line_text"], "\n").alias("line_text")
    )
    with_uri_df = records_df.join(
        F.broadcast(splits_df.selectExpr("split AS owner", "uri")), "owner"
    )
    return with_uri_df.select("uri", "line_text"), {
        row.uri for row in malformed_df.collect()
    }


def _describe_splits(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``split``, with its file's ``header`` position and a ``malformed`` flag.

    Lines up to position ``cut``, or all lines if it is null, continue a record that started in the
    split identified by ``earlier``.
    """
    file_window = Window.partitionBy("uri").orderBy("offset")
    position = F.col("position")
    flags = ("opens", "stays")
    bounds_df = lines_df.groupBy("uri", "offset").agg(
        F.min(F.when(F.col("line_text") != "", position)).alias("header"),
        F.max(position).alias("last"),
    )
    index_cols = {
        "split": F.row_number().over(Window.orderBy("uri", "offset")) - 1,
        "header": F.first("header", True).over(file_window),
        "last": F.max_by("last", "offset").over(Window.partitionBy("uri")),
    }
    splits_df = materialize(bounds_df.withColumns(index_cols))

    def has_invalid_ending(in_quotes: Column) -> Column:
        return F.when(position == F.col("last"), in_quotes).otherwise(
            F.col("other_end") & ~in_quotes
        )

    indexed_df = lines_df.join(F.broadcast(splits_df), ["uri", "offset"])
    split_window = Window.partitionBy("split").orderBy("position")
    end_states_df = (
        _propagate_quote_state(
            indexed_df.repartitionById(splits_df.count(), "split"), split_window
        )
        .groupBy("split")
        .agg(
            *(F.max_by(flag, position).alias(flag) for flag in flags),
            *(
                F.bool_or(has_invalid_ending(F.col(flag))).alias(f"wrong_{flag}")
                for flag in flags
            ),
            F.min(F.when(~F.col("stays"), position)).alias("cut"),
        )
    )
    starts_in_quotes = F.lag("opens").over(file_window)
    resolved_cols = {
        "cut": F.when(starts_in_quotes, F.col("cut")).otherwise(-1),
        "malformed": F.when(starts_in_quotes, F.col("wrong_stays")).otherwise(
            F.col("wrong_opens")
        ),
    }
    boundary_split = F.when(F.isnotnull("cut"), F.col("split"))
    previous_owner = F.max(boundary_split).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    state_df = _propagate_quote_state(
        splits_df.join(end_states_df, "split"), file_window
    ).withColumns(resolved_cols)
    return state_df.select(
        "uri",
        "offset",
        "split",
        "header",
        *resolved_cols,
        previous_owner.alias("earlier"),
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``opens`` and ``stays`` with the cumulative quote state through that row.

    A row with equal flags resets the state, and each later row with only ``opens`` set toggles it.
    """
    opens = F.col("opens")
    stays = F.col("stays")
    flipped = F.col("flipped")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity_df = segments_df.withColumn(
        "flipped", F.count_if(opens & ~stays).over(running_window) % 2 == 1
    )
    base_state = F.last(F.when(opens == stays, opens != flipped), True).over(
        running_window
    )
    state_cols = {
        flag: F.coalesce("settled", F.lit(starts_in_quotes)) != flipped
        for flag, starts_in_quotes in (("opens", False), ("stays", True))
    }
    return (
        parity_df.withColumn("settled", base_state)
        .withColumns(state_cols)
        .drop("settled", "flipped")
    )


def _ends_in_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)
