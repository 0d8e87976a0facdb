"""Format chat turns as transcripts with a loss mask, using only Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive turns with
the same role are merged into one message, separated by ``<|im_sep|>``. Within a text, ``<|`` is escaped as ``<\\|``,
keeping any backslashes already between the two characters. This prevents marker injection and is fully reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    flatten,
    get,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from barsift.llm.frames import bind, build_struct, to_text, with_struct_fields
from barsift.operators.ordering import Blocks

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def format_chats(
    turns_df: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Build the transcript and loss spans for each conversation.

    Output columns are the id, ``part``, ``role_before``, ``n_turns``, ``n_messages``, ``transcript`` and
    ``loss_spans``.

    Spans use zero-based code point offsets and cover exactly the texts of ``loss_roles``. Conversations longer than
    ``part_turns`` turns continue in parts 1, 2 and so on, so no row or task has to hold an entire conversation. Each
    continuation starts immediately after a text from ``role_before``, and ``n_messages`` counts the messages that
    start in that part. Concatenating the parts in order reproduces the full transcript exactly.

    Turns are ordered by turn number, nulls first, with ties broken by role and text. Null roles and texts are treated
    as empty, and long values are not truncated. Duplicate rows are kept. Rows with a null id form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    normalized_df = turns_df.select(
        col(id_col).alias("id"),
        col(turn_col).alias("turn"),
        to_text(role_col).alias("role"),
        to_text(text_col).alias("text"),
    )
    numbered_df = Blocks.cut(
        normalized_df, ["id"], ["turn", "role", "text"]
    ).running_counts({"place": lit(True)})
    # Copy the last turn of each part into the next part to supply its role_before.
    is_boundary = f"place % {part_turns} = 0 AND place < place_total"
    exploded_df = numbered_df.selectExpr(
        "*", f"explode(if({is_boundary}, array(true, false), array(true))) AS is_own"
    )
    turn = build_struct(place=col("place"), role=col("role"), text=escape(col("text")))
    parts_df = exploded_df.groupBy(
        "id", expr(f"(place - int(is_own)) DIV {part_turns} AS part")
    ).agg(
        expr("max(role) FILTER (WHERE NOT is_own) AS role_before"),
        expr("count_if(is_own) AS n_turns"),
        expr("bool_or(place = place_total) AS is_last"),
        sort_array(collect_list(when(col("is_own"), turn))).alias("turns"),
    )

    def format_part(messages: Column) -> Column:
        texts = zip_with(
            _turn_prefixes(messages),
            messages,
            lambda prefix, message: concat(prefix, message["text"]),
        )
        return build_struct(
            n_messages=size(messages)
            - messages[0]["role"].eqNullSafe(col("role_before")).cast("int"),
            transcript=concat_ws("", texts, when(col("is_last"), END)),
            loss_spans=_loss_spans(col("turns"), loss_roles),
        )

    formatted_df = with_struct_fields(
        parts_df, bind(_merge_consecutive_turns(col("turns")), format_part)
    )
    return formatted_df.drop("turns", "is_last").withColumnRenamed("id", id_col)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(transcript: Column, role_before: Column) -> Column:
    """Parse a transcript, or one part of it, into the ``role`` and original ``text`` of each turn."""

    def parse_message(header_and_body: Column) -> Column:
        role = url_decode(substr(header_and_body[0], lit(len(START) + 1)))
        return transform(
            _split(header_and_body[1], SEPARATOR),
            lambda text: build_struct(role=role, text=unescape(text)),
        )

    messages = array_remove(
        _split(concat_ws("", _format_header(role_before), transcript), END), ""
    )
    turns = flatten(
        transform(
            messages, lambda message: bind(split(message, "\n", 2), parse_message)
        )
    )
    return F.filter(turns, lambda _, i: role_before.isNull() | (i > 0))


def extract_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without separators.

    UTF-32 allows direct indexing, whereas UTF-8 would require scanning from the start of the transcript for each span.
    """

    def extract_spans(utf32_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            # Include the preceding character so that decoding does not strip a leading byte order mark.
            padded = substring(
                utf32_bytes, 4 * span["start"] - 3, 4 * span["length"] + 4
            )
            return unescape(substr(decode(padded, "UTF-32"), lit(2)))

        return array_join(transform(loss_spans, decode_span), "")

    return bind(encode(transcript, "UTF-32"), extract_spans)


def _split(text: Column, delimiter: str) -> Column:
    return split(text, rf"\Q{delimiter}\E")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of consecutive turns with the same role into one message."""

    def build_messages(starts: Column) -> Column:
        def merge_run(start: Column, run_index: Column) -> Column:
            run = F.slice(
                turns,
                start + 1,
                coalesce(get(starts, run_index + 1), size(turns)) - start,
            )
            return build_struct(
                role=turns[start]["role"], text=array_join(run["text"], SEPARATOR)
            )

        return transform(starts, merge_run)

    def run_start_or_null(turn: Column, index: Column) -> Column:
        return when(~turn["role"].eqNullSafe(get(turns, index - 1)["role"]), index)

    return bind(array_compact(transform(turns, run_start_or_null)), build_messages)


def _format_header(role: Column) -> Column:
    return concat(lit(START), url_encode(role), lit("\n"))


def _turn_prefixes(turns: Column) -> Column:
    """Return the markup that separates each turn or message in a part from the preceding text."""

    def build_prefix(turn: Column, index: Column) -> Column:
        prev_role = coalesce(get(turns, index - 1)["role"], "role_before")
        new_message_prefix = concat_ws(
            "", when(prev_role.isNotNull(), END), _format_header(turn["role"])
        )
        return when(prev_role == turn["role"], SEPARATOR).otherwise(new_message_prefix)

    return transform(turns, build_prefix)


def _loss_spans(turns: Column, loss_roles: Sequence[str]) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        length = F.length(turn["text"])
        return when(
            turn["role"].isin(*loss_roles),
            build_struct(start=end - length, length=length),
        )

    turn_lengths = zip_with(
        _turn_prefixes(turns),
        turns,
        lambda prefix, turn: F.length(prefix) + F.length(turn["text"]),
    )
    return array_compact(zip_with(turns, bind(turn_lengths, _prefix_sums), build_span))


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride at each step. Appending sums one by one would copy the array each time."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers)).cast("int")), numbers, scan_step
    )
