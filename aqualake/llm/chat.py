"""Chat turns with typed content parts, flattened to one marked text.

A turn's content is a list of parts: text, image, audio or document. Each part
is visited in order. Text is kept with control strings escaped; an attachment
leaves a placeholder in the text, and its reference and the number of tokens
that will take the placeholder's place are recorded. Everything is built from
Spark functions, so it runs inside the engine.

Marks look like ``<|name|>``. Inside texts each ``<|`` is written ``<||``; no
mark follows that form, so ``unescape`` restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_parts(text: Column) -> Column:
    """A content list that holds ``text`` alone; a null text counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"))).cast(
        "array<struct<type:string,text:string>>"
    )


def expanded_tokens(part: Column, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 256) -> Column:
    """Tokens that replace an attachment's placeholder; at least one, also where sizes are unknown."""
    return F.greatest(
        F.lit(1),
        F.coalesce(
            F.when(part["type"] == "image", F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch))
            .when(part["type"] == "audio", F.ceil(part["seconds"] * audio_rate))
            .when(part["type"] == "document", part["pages"].cast("long") * page_tokens),
            F.lit(1),
        ),
    ).cast("long")


def _visit(part: Column) -> Column:
    """Text that stands for one part; parts of an unknown type keep their text."""
    return F.when(part["type"].isin(*ATTACHMENTS), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _body(content: Column) -> Column:
    """All parts in one text. Where a text ends in ``<`` and the next begins with ``|``, the two are escaped as one."""

    def joined(before: Column, part: Column) -> Column:
        new = _visit(part)
        return F.concat(before, F.when(before.endswith("<") & new.startswith("|"), "|").otherwise(""), new)

    return F.aggregate(content, F.lit(""), joined)


def format_conversations(turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), typed: bool = False) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``content``).

    ``content`` is a list of parts; with ``typed`` they have the fields of
    PART_TYPE, else ``type`` and ``text`` only. Returns ``conv_id``,
    ``n_turns``, ``formatted``, ``segments`` (the pieces of ``formatted`` in
    order, each marked whether it counts for the loss), ``attachments``
    (``type``, ``ref``, ``tokens``, in the order of their placeholders) and
    ``attachment_tokens``. Turns are ordered by ``turn``, nulls first, equal
    turns by role and content; repeated rows stay. A null role, text or content
    counts as empty; rows with a null ``conv_id`` form one conversation.
    """
    content = F.coalesce(F.col("content"), F.array().cast(turns.schema["content"].dataType))
    role = F.coalesce(F.col("role"), F.lit(""))
    attached = F.filter(content, lambda p: p["type"].isin(*ATTACHMENTS))
    record = lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens"))
    nothing = F.array().cast("array<struct<type:string,ref:string,tokens:bigint>>")
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        _body(content).alias("body"),
        (F.transform(attached, record) if typed else nothing).alias("attachments"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit("<|turn|>"), escape(t["role"]), F.lit("<|text|>")).alias("text"), F.lit(False).alias("loss")),
                F.struct(t["body"].alias("text"), t["role"].isin(*loss_roles).alias("loss")),
                F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    flat = grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"), attachments.alias("attachments"))
    return flat.select(
        "conv_id",
        "n_turns",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text as an array of (``role``, ``text``), unescaped; placeholders stay marks."""
    pieces = F.split(formatted, r"<\|end\|>")
    halves = lambda piece: F.split(F.substr(piece, F.lit(len("<|turn|>") + 1)), r"<\|text\|>")
    pair = lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: pair(halves(p)))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and sum up what reads back.

    Per conversation: ``n_turns``, ``turns_sha256`` over role, newline, text,
    newline of each turn, ``loss_chars`` and ``loss_sha256`` of the text under
    the loss mask, and ``formatted_chars``.
    """
    rows = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("content"))
    out = format_conversations(rows)
    back = out.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"), F.length("formatted").alias("chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
