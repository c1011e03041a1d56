"""Chat formatting: typed content parts become one marked-up text with a loss mask.

Turns look like ``<|im_start|>role``, a line feed, the content, ``<|im_end|>`` and a line feed. Images,
audio and documents leave placeholders such as ``<|image|>`` in the text; what they refer to, and
how many tokens each will take, is listed beside it in the same order. No content can imitate a
mark: in texts, a backslash is put between ``<`` and ``|`` and taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
#: Tokens that attachments expand to: image patches of 28 x 28 pixels, audio seconds, document pages.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1_024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on the marked line, so their line feeds are written out."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    pieces = F.transform(F.split(role, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(pieces, "\\"))


def _is_attached(part: Column) -> Column:
    return F.coalesce(part["type"].isin("image", "audio", "document"), F.lit(False))


def _content(parts: Column) -> Column:
    """The parts as marked-up text; a part of unknown type leaves its text.

    Neighbouring texts are joined before they are escaped, since a mark could be spread over them.
    """
    def add(so_far: Column, part: Column) -> Column:
        mark = F.concat(so_far["done"], escape(so_far["open"]), F.lit("<|"), part["type"], F.lit("|>"))
        text = F.concat(so_far["open"], F.coalesce(part["text"], F.lit("")))
        attached = _is_attached(part)
        return F.struct(F.when(attached, mark).otherwise(so_far["done"]).alias("done"), F.when(attached, "").otherwise(text).alias("open"))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, add, lambda end: F.concat(end["done"], escape(end["open"])))


def _expanded_tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    return F.coalesce(
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"].cast("long") * TOKENS_PER_PAGE),
        F.lit(1),
    ).cast("long")


def text_parts(text: Column) -> Column:
    """A message that is only text, as content parts."""
    none = [F.lit(None).cast(t).alias(n) for n, t in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *none))


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    parts_col: str = "parts", trained_role: str = "assistant",
) -> DataFrame:
    """One row for each conversation: ``conv_col``, ``segments`` and ``attachments``.

    The formatted text is the ``text`` of the segments in order; ``loss`` marks those to train on.
    ``attachments`` lists type, ref and tokens of each placeholder in order. Turns are ordered by
    number, then role and content; repeated turns stay, null numbers come first, and null roles and
    contents count as empty. Rows with a null conversation id form one conversation.
    """
    role, parts = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    content = _content(parts)
    attached = F.transform(
        F.filter(parts, _is_attached),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _expanded_tokens(p).alias("tokens")),
    )
    one = turns.select(
        F.col(conv_col),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), content.alias("content"), attached.alias("attached")).alias("_turn"),
    )
    grouped = one.groupBy(conv_col).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return grouped.select(
        F.col(conv_col),
        F.flatten(F.transform("_turns", lambda t: F.array(
            segment(F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            segment(t["content"], t["role"] == trained_role),
            segment(F.lit(END + "\n"), F.lit(False)),
        ))).alias("segments"),
        F.flatten(F.transform("_turns", lambda t: t["attached"])).alias("attachments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda x: x != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 2 - len(END))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format text-only conversations and describe each by what can be read back from the result."""
    chats = format_chats(rows.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    whole = chats.withColumn("formatted", formatted_text(F.col("segments")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = whole.select("conv_id", "formatted", "attachments", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
    )
