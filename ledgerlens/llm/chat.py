"""Chat transcripts as one training text each, with a loss mask over the assistant's words.

Turns are grouped per conversation, sorted, and rendered with array expressions only. A run of
adjacent turns with one role shares a header; the single turns stay apart behind a part mark, so
the rendering can be read back turn by turn.

The template's own marks and the marks of other common chat templates never occur inside a
rendered text: each gets one backslash after its first character, and a mark that already has
backslashes there gets one more. Removing one backslash restores every text exactly.

Defined cases: a null text or role is an empty one; equal turn numbers are ordered by role and
text; repeated rows are repeated turns; rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
PART = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

# What follows the first character of a control mark: <|...|>, <s>, </s>, [INST], <<SYS>>, <start_of_turn>.
_MARK_TAIL = r"(\||/?s>|/?INST\]|</?SYS>>|(?:start|end)_of_turn>)"


def escape_marks(text: Column) -> Column:
    """``text`` with a backslash inside every control mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK_TAIL, r"$1\\$2$3")


def unescape_marks(text: Column) -> Column:
    """The inverse of ``escape_marks``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK_TAIL, "$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Columns: ``conv_id``; ``formatted``, the rendered conversation; and ``segments``, the same text
    cut into pieces of (text, loss), where loss marks what the model is trained to produce.
    """
    rendered = turns.select("conv_id", F.struct(
        "turn",
        F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
        escape_marks(F.coalesce("text", F.lit(""))).alias("text")).alias("turn"))
    ordered = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    previous_roles = F.concat(
        F.array(F.lit(None).cast("string")),
        F.transform(F.slice("turns", 1, F.size("turns") - 1), lambda t: t.role))

    def pieces(turn: Column, previous: Column) -> Column:
        header = F.concat(F.lit(TURN_START), turn.role, F.lit("\n"))
        mark = (F.when(previous.isNull(), header)
                .when(previous == turn.role, F.lit(PART))
                .otherwise(F.concat(F.lit(TURN_END), header)))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(turn.text.alias("text"), (turn.role == loss_role).alias("loss")))

    end = F.array(F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.zip_with("turns", previous_roles, pieces)), end)
    return (ordered.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"),
                    "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")

    def turns_of(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        body = F.substr(block, F.length(header) + 2)
        return F.transform(F.split(body, r"<\|im_sep\|>"),
                           lambda text: F.struct(role.alias("role"), unescape_marks(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def loss_text(segments: Column) -> Column:
    """The original text under the loss mask, in order and with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape_marks(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and sum it up in counts and SHA-256 digests.

    A training run stores these beside the formatted data to prove later that no turn was lost,
    reordered or altered, and that the loss covers exactly the assistant's text.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
