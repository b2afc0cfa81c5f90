"""Format conversations with typed content parts for training, using only built-in Spark functions.

Each turn is rendered as ``<turn>role<body>content</turn>`` followed by a newline. A visitor flattens
its content parts: text is rendered inline, and image, audio and document parts become numbered
placeholders such as ``<image 1>``. In roles and text, ``&`` and ``<`` are escaped as ``&amp;`` and
``&lt;``, so text cannot be mistaken for a delimiter or placeholder and always round-trips exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    instr,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from vacancylens.functions.values import evaluate_once
from vacancylens.llm.columns import unique_column_name
from vacancylens.llm.shuffles import number_rows
from vacancylens.sources.scratch import materialize

# Schema of a message part. ``type`` (text, image, audio or document) determines which fields apply.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"

_MAX_SECONDS = 1e12


def escape(text: Column) -> Column:
    raw_text = coalesce(text, lit(""))
    return replace(replace(raw_text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. Subclass it to match another model's token accounting.

    An attachment whose size is missing or not positive counts as ``default_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct with ``text`` set for text parts, or ``kind``, ``uri`` and ``tokens`` for attachments."""
        part_type = lower(coalesce(part["type"], lit("text")))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.attachment("attachment", part, lit(None)))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_piece(text=escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            when(part[dim] > 0, ceil(part[dim] / self.patch_pixels))
            for dim in ("width", "height")
        )
        return self.attachment("image", part, n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = when(
            (part["seconds"] > 0) & (part["seconds"] < _MAX_SECONDS), part["seconds"]
        )
        return self.attachment("audio", part, ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        pages = when(part["pages"] > 0, part["pages"].cast("long"))
        return self.attachment("document", part, pages * self.tokens_per_page)

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return _make_piece(
            kind=lit(kind),
            uri=part["uri"],
            tokens=coalesce(tokens, lit(self.default_tokens)),
        )


def _make_struct(types: dict[str, str], values: dict[str, Column]) -> Column:
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in types.items()
        )
    )


def _make_piece(**values: Column) -> Column:
    return _make_struct(
        {"text": "string", "kind": "string", "uri": "string", "tokens": "long"}, values
    )


def add_text_parts(turns: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``parts`` column that wraps each turn's text in one text part, replacing any existing ``parts``."""
    return turns.withColumn(
        "parts",
        array(_make_struct(PART_FIELDS, {"type": lit("text"), "text": col(text)})),
    )


def split_by_turn_limit(
    messages: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Split messages into conversations with at most ``max_turns`` rows and conversations with more.

    Only counts are shuffled. The ids of long conversations are materialized so Spark can tell whether
    they are small enough to broadcast. Rows with a null id form one conversation.
    """
    id_col = unique_column_name(messages, "long_id")
    count_col = unique_column_name(messages, "size")
    turn_counts = messages.groupBy(col("conv_id").alias(id_col)).agg(
        count("*").alias(count_col)
    )
    long_conversations = materialize(
        turn_counts.filter(col(count_col) > max_turns), "long-conversations"
    )
    if long_conversations.isEmpty():
        return messages, messages.limit(0)
    joined = messages.join(
        long_conversations, col("conv_id").eqNullSafe(col(id_col)), "left"
    ).drop(id_col)
    is_long = col(count_col).isNotNull()
    return joined.filter(~is_long).drop(count_col), joined.filter(is_long).drop(
        count_col
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    - ``formatted`` is the rendered text.
    - ``loss_spans`` (``start``, ``end``) cover the non-empty text parts of ``trained_roles``.
    - ``attachments`` lists each placeholder's ``number``, ``kind``, ``uri``, expanded ``tokens``,
      ``start`` and ``end``, and ``attachment_tokens`` is their total token count.

    Offsets are UTF-8 byte offsets into ``formatted``, matching byte-level tokenizers. Messages are ordered
    by turn, nulls last, with ties broken by role and content; duplicate rows become repeated turns. A null
    role, text or parts array is treated as empty. A part with a null type is text, and one with an unknown
    type is an ``attachment``. Rows with a null id form one conversation.

    Each example is one row, so a single task builds it. Set ``turns_per_segment`` to split oversized
    conversations into several examples, numbered by ``segment`` and built in parallel. Segments are
    based on message count, so a conversation is split even if its ``turn`` values are all null or equal.
    """
    df = messages.select("conv_id", "turn", "role", "parts")
    group_cols = ["conv_id"]
    if turns_per_segment:
        keyed = df.withColumns(
            {"conversation": struct("conv_id"), "unplaced": col("turn").isNull()}
        )
        numbered = number_rows(
            keyed, "conversation", ["unplaced", "turn", "role", "parts"], "place"
        )
        df = numbered.withColumn("segment", expr(f"place DIV {turns_per_segment}"))
        group_cols = [*group_cols, "segment"]
    rendered = _render_parts_with_offsets(df, group_cols, visitor)

    def collect_ordered(*fields: str, where: Column = lit(True)) -> Column:
        sortable = struct("message", "part", struct(*fields).alias("value"))
        return sort_array(collect_list(when(where, sortable)))["value"]

    is_text = col("kind").isNull()
    is_loss_span = (
        is_text & col("role").isin(list(trained_roles)) & (col("start") < col("end"))
    )
    return rendered.groupBy(*group_cols).agg(
        array_join(collect_ordered("written")["written"], "").alias("formatted"),
        collect_ordered("start", "end", where=is_loss_span).alias("loss_spans"),
        collect_ordered(
            "number", "kind", "uri", "tokens", "start", "end", where=~is_text
        ).alias("attachments"),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def _render_parts_with_offsets(
    df: DataFrame, keys: list[str], visitor: PartVisitor
) -> DataFrame:
    """Return one row per part with its rendered text (``written``, including delimiters) and content offsets."""
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("message", "part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = df.withColumn("message", row_number().over(turn_window)).select(
        *keys,
        "message",
        "role",
        size("parts").alias("size"),
        posexplode_outer("parts").alias("part", "piece"),
    )
    rendered = parts.withColumn("piece", visitor.visit(col("piece"))).select(
        "*", "piece.*"
    )

    header = concat(lit(TURN_START), escape(col("role")), lit(BODY_START))
    header = when(col("part") > 0, "").otherwise(header)
    footer = when(col("part") < col("size") - 1, "").otherwise(TURN_END)
    content = coalesce("text", format_string("<%s %d>", "kind", "number"))
    return (
        rendered.withColumn("number", count("kind").over(running_window))
        .withColumns(
            {
                "written": concat(header, content, footer),
                "length": octet_length(content),
            }
        )
        .withColumn(
            "end",
            F.sum(octet_length("written")).over(running_window) - octet_length(footer),
        )
        .withColumn("start", col("end") - col("length"))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into (``role``, ``text``) turns. Placeholders stay in the text."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, BODY_START, 1), TURN_START, -1)
        text = substr(turn, instr(turn, BODY_START) + len(BODY_START))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated in order with no separator."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )
            )

        return array_join(transform(loss_spans, extract_span), "")

    return evaluate_once(formatted.cast("binary"), concat_spans)
