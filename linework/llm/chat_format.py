"""Make training examples from conversations: one for every assistant turn.

An example is all turns before a reply as context, and the reply itself, which alone is trained. All
examples of a conversation begin alike: each is a prefix of the conversation's formatted text.
:func:`format_turns` formats every turn once and marks its example by two lengths, and
:func:`example_texts` makes the examples themselves from that, each with its whole context.

A turn is formatted as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Inside texts and roles, every ``<|`` gets a backslash between its two characters, one more than it has
already. Control strings therefore only occur where a turn begins or ends, and reading gives back every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL)
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
_DIGESTS_DDL = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _escaped_role(role: Column) -> Column:
    """A role on one line: line feeds become ``\\n``, backslashes are doubled."""
    return _escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape(text: str) -> str:
    """The text as it was before it was formatted."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "|" in text else text


def unescape_role(role: str) -> str:
    """The role as it was before it was formatted."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: DataFrame) -> DataFrame:
    """The formatted turns of ``turns (conv_id, turn, role, text)``, with an example for every reply.

    Returns ``conv_id``; ``position``, from 1 in the order of ``turn``; ``formatted``, the turn's text
    with its markup; ``start``, the characters of the conversation before it; and for assistant turns,
    ``context_chars`` and ``reply_chars``: the example is the first ``context_chars`` characters of the
    conversation as context and the next ``reply_chars`` as the trained reply. Both are NULL for other turns.

    A NULL role or text counts as empty. Turns that share a number, or have none, are ordered by role and
    text, and repeated rows stay. Rows with a NULL ``conv_id`` form one conversation. Other columns are
    ignored. The rows of a conversation lie together and in order.
    """
    given = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    sorted_turns = given.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    head = F.concat(F.lit(START), _escaped_role(F.col("role")), F.lit("\n"))
    parts = sorted_turns.withColumns({"head": head, "body": _escaped(F.col("text"))}).withColumn(
        "formatted", F.concat("head", "body", F.lit(END)))
    before = F.sum(F.length("formatted")).over(conversation.rowsBetween(Window.unboundedPreceding, -1))
    trained = F.col("role") == TRAINED_ROLE
    return (parts.withColumns({"position": F.row_number().over(conversation), "start": F.coalesce(before, F.lit(0)).cast("long")})
            .select("conv_id", "position", "formatted", "start",
                    F.when(trained, F.col("start") + F.length("head")).alias("context_chars"),
                    F.when(trained, F.length("body").cast("long")).alias("reply_chars")))


def example_texts(formatted: DataFrame, unanswered: bool = False) -> DataFrame:
    """Every example of :func:`format_turns` written out: ``conv_id, position, context, reply``.

    With ``unanswered``, a conversation that doesn't end with a reply has one more row, with all its turns
    as ``context`` and a NULL ``reply``. The rows of a conversation lie together and in order.
    """
    conversation = Window.partitionBy("conv_id").orderBy("position")
    earlier = F.array_join(F.collect_list("formatted").over(conversation.rowsBetween(Window.unboundedPreceding, -1)), "")
    head = F.col("context_chars") - F.col("start")
    own = F.coalesce(F.substring("formatted", F.lit(1), head), "formatted")
    is_last = F.lead("position").over(conversation).isNull()
    return (formatted.withColumns({"context": F.concat(earlier, own), "is_last": is_last})
            .where(F.col("reply_chars").isNotNull() | (F.lit(unanswered) & F.col("is_last")))
            .select("conv_id", "position", "context", F.substring("formatted", head + 1, F.col("reply_chars")).alias("reply")))


class _Conversation:
    """Running digests of one conversation while its formatted turns are read."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def _read(self, formatted: str, reply: str | None) -> None:
        for role, text in _TURN.findall(formatted):
            self.all.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
            self.turns += 1
        if reply is not None:
            reply = unescape(reply)
            self.loss.update(reply.encode())
            self.loss_chars += len(reply)
        self.chars += len(formatted)

    def read_turn(self, formatted: str, start: int, context_chars: int | None, reply_chars: int | None) -> None:
        at = None if reply_chars is None else context_chars - start
        self._read(formatted, None if at is None else formatted[at:at + reply_chars])

    def read_example(self, context: str, reply: str | None) -> None:
        """Read what the example adds to the one before it."""
        self._read(context[self.chars:] + ("" if reply is None else reply + END), reply)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digests(rows: DataFrame, read_row: Callable[..., None]) -> DataFrame:
    """The digests of each conversation, whose ``rows`` begin with its id and are given to ``read_row`` in order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Conversation(conv_id)
                read_row(current, *row)
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, row)) for row in done], _DIGESTS)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, current.row()))], _DIGESTS)

    return rows.mapInArrow(read, _DIGESTS_DDL)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the output of :func:`format_turns` says, read back from the formatted text.

    Returns for each conversation ``conv_id``; ``n_turns``; ``turns_sha256``, of each turn's role, a line
    feed, its text and a line feed; ``loss_chars`` and ``loss_sha256`` of the trained replies joined
    together; and ``formatted_chars``. Turns are read one after another, so a conversation may be of any length.
    """
    return _digests(formatted.select("conv_id", "formatted", "start", "context_chars", "reply_chars"), _Conversation.read_turn)


def read_examples(examples: DataFrame) -> DataFrame:
    """The columns of :func:`read_conversations`, read back from the output of :func:`example_texts`.

    Turns after the last reply are only known from the rows that ``unanswered`` adds.
    """
    return _digests(examples.select("conv_id", "context", "reply"), _Conversation.read_example)
