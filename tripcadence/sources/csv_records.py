"""Reassemble multiline CSV records without reading a whole file in a single task.

Whether a line starts inside a quoted value depends on all preceding lines, but each line can only
set, toggle or preserve that state. Each file split therefore computes its lines' states for both
possible initial states. Applying the same transitions across splits then resolves the actual one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tripcadence.functions.parsing import is_full_match
from tripcadence.operators.history import with_history
from tripcadence.operators.skew import skew_aware_join
from tripcadence.sources.scratch import materialize

# Only a quote at the start of a field opens a quoted value; any other is a literal character.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'(?:(?>{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}'
)
_CLOSES_MID_FIELD_PATTERN = rf'^{_OPEN_QUOTE_PATTERN}"[^,]'


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line ends inside a quoted value, assuming that it starts a record."""
    return line.contains('"') & is_full_match(line, _ENDS_IN_QUOTES_PATTERN)


def compute_quote_states(lines_df: DataFrame) -> DataFrame:
    """Materialize lines (`value`, `file`, `split`, `read_order`) with their quote states within each split."""
    transitions_df = _with_quote_transitions(
        lines_df,
        ends_inside_quotes(F.col("value")),
        ends_inside_quotes(_as_continuation_line()),
    )
    return materialize(
        _with_quote_states(
            transitions_df, Window.partitionBy("file", "split").orderBy("read_order")
        )
    )


def assemble_records(states_df: DataFrame) -> DataFrame:
    """Return the `value` and position of each non-blank, non-header record in the `compute_quote_states` output.

    Raises `ValueError` if a quote is never closed, or is closed only in the middle of a field on a later
    line, because other records would be merged into the quoted value.
    """
    is_non_blank = F.trim("value") != ""
    splits_df = states_df.groupBy("file", "split").agg(
        *(
            F.max_by(f"after_{state}", "read_order").alias(state)
            for state in ("outside", "inside")
        ),
        F.min(F.when(is_non_blank, F.col("read_order"))).alias("first_line"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = _with_quote_states(
        _with_quote_transitions(splits_df, F.col("outside"), F.col("inside")),
        file_window,
    )
    is_unclosed = F.col("after_outside") & F.lead("split").over(file_window).isNull()
    header_position = F.first("first_line", ignorenulls=True).over(file_window)
    splits_df = splits_df.withColumns(
        {
            "entered": F.col("before_outside"),
            "unclosed": is_unclosed,
            "header": header_position,
        }
    )
    splits_df = materialize(
        splits_df.select("file", "split", "entered", "unclosed", "header")
    )

    lines_df = skew_aware_join(
        states_df, splits_df, ["file", "split"], spread_by="read_order"
    ).withColumns(
        {
            side: F.expr(f"if(entered, {side}_inside, {side}_outside)")
            for side in ("before", "after")
        }
    )
    fragments_df = materialize(lines_df.filter("before OR after"))
    if malformed_row := fragments_df.filter(
        F.col("unclosed")
        | (F.col("before") & _as_continuation_line().rlike(_CLOSES_MID_FIELD_PATTERN))
    ).first():
        raise ValueError(
            f"{malformed_row.file} has an unclosed quote, which would swallow the lines after it"
        )
    ends_record = (~F.col("after")).cast("int")
    fragments_df = with_history(
        fragments_df,
        ["file"],
        ["split", "read_order"],
        earlier_sums={"record": ends_record},
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "read_order", "value"))
    )
    position_cols = (
        sorted_lines[0][name].alias(name) for name in ("split", "read_order")
    )
    multiline_df = fragments_df.groupBy("file", "record").agg(
        F.array_join(sorted_lines["value"], "\n").alias("value"), *position_cols
    )
    single_line_df = lines_df.filter(
        "NOT before AND NOT after AND read_order <> header"
    ).filter(is_non_blank)
    return multiline_df.drop("record").unionByName(
        single_line_df.select("file", "value", "split", "read_order")
    )


def _as_continuation_line() -> Column:
    """Prefix the line with a quote so that it parses as if it started inside a quoted value."""
    return F.concat(F.lit('"'), F.col("value"))


def _with_quote_transitions(
    df: DataFrame, from_outside: Column, from_inside: Column
) -> DataFrame:
    forced_state = F.when(from_outside == from_inside, from_outside)
    return df.withColumns(
        {"sets": forced_state, "flips": (from_outside & ~from_inside).cast("int")}
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether a quote is open `before` and `after` each row, for both initial states (`outside`, `inside`)."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("flipped", F.sum("flips").over(running_window) % 2 == 1)
    df = df.withColumn(
        "base",
        F.last(F.col("sets") != F.col("flipped"), ignorenulls=True).over(
            running_window
        ),
    )
    initial_states = {"outside": False, "inside": True}
    after_cols = {
        f"after_{name}": F.coalesce("base", F.lit(state)) != F.col("flipped")
        for name, state in initial_states.items()
    }
    before_cols = {
        f"before_{name}": F.lag(f"after_{name}", 1, state).over(window)
        for name, state in initial_states.items()
    }
    return (
        df.withColumns(after_cols)
        .withColumns(before_cols)
        .drop("sets", "flips", "flipped", "base")
    )
