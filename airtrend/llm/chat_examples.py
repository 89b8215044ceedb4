"""Turn conversations into training examples, one for each assistant reply.

An example is a reply with everything said before it, rendered turn by turn. Only
the reply's own span is trained on, so each reply is learned once, although it also
stands in the context of the replies after it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning to chat templates; none is left whole inside a text.
CONTROL = [TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: Splits a control string after its first character; a backslash of the text is doubled.
BREAK = "\\"
TURN = re.compile(re.escape(TURN_START) + r"((?:\\.|[^\\\n])*)\n(.*?)" + re.escape(TURN_END) + r"\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """The text with no control string in it; ``unescaped`` gives it back."""
    doubled = F.replace(text, F.lit(BREAK), F.lit(2 * BREAK))
    starts = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(doubled, starts, r"\\")


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def chat_examples(turns: DataFrame) -> DataFrame:
    """Expand each assistant turn into an example with its whole context.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of
    ``turn`` (null first, ties by role and text); a null role or text is empty and
    repeated rows are repeated turns. Returns, for each reply, conv_id, example (from
    1), text (the rendered conversation up to and with the reply), reply_start and
    reply_end (the characters of the text to train on). A conversation that does not
    end with a reply has one more row, with its whole text and the rest null: nothing
    in it is trained on. An empty table gives an empty result.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A line break in a role would end it early, so it stands after a backslash.
    head = F.concat(F.lit(TURN_START), F.replace(role, F.lit("\n"), F.lit(BREAK + "\n")), F.lit("\n"))
    rendered = turns.select("conv_id", "turn", "role", "text", F.col("role").eqNullSafe("assistant").alias("reply"), F.length(text).alias("size"),
                            F.concat(head, text, F.lit(TURN_END + "\n")).alias("rendered"))
    said = rendered.select("conv_id", "reply", "size", F.collect_list("rendered").over(upto).alias("said"),
                           F.count_if("reply").over(upto).alias("number"), F.lead(F.lit(True)).over(order).isNull().alias("last"))
    whole = said.where("reply or last").select("conv_id", "reply", "size", "number", F.array_join("said", "").alias("text"))
    end = F.length("text") - len(TURN_END + "\n")
    of_reply = {"reply_start": end - F.col("size"), "reply_end": end}
    return whole.select("conv_id", F.when(F.col("reply"), F.col("number")).alias("example"), "text",
                        *[F.when(F.col("reply"), c).alias(name) for name, c in of_reply.items()])


def example_texts(examples: DataFrame) -> DataFrame:
    """Split each example into what is given and what is learned: conv_id, example, context and reply."""
    return examples.where("example is not null").select(
        "conv_id", "example", F.expr("substring(text, 1, reply_start)").alias("context"),
        F.expr("substring(text, reply_start + 1, reply_end - reply_start)").alias("reply"))


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long"


def read_back(examples: DataFrame) -> DataFrame:
    """Parse examples again and digest what they hold, one row per conversation.

    Takes the rows as ``chat_examples`` gives them, those of a conversation together
    and in order. Each one goes on where the one before it ended, so every turn is
    parsed once.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list | None = None

        def row() -> dict:
            conv_id, turns, all_turns, chars, loss, formatted, replies = now
            return dict(conv_id=conv_id, n_turns=turns, turns_sha256=all_turns.hexdigest(), loss_chars=chars, loss_sha256=loss.hexdigest(),
                        formatted_chars=formatted, n_examples=replies)

        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in DIGESTS.split(", ")])
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                conv_id, text, reply_start, reply_end = (c[i].as_py() for c in batch.columns)
                if now is None or now[0] != conv_id:
                    if now:
                        done.append(row())
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for turn in TURN.finditer(text, now[5]):
                    now[1] += 1
                    now[2].update(f"{unescaped(turn[1])}\n{unescaped(turn[2])}\n".encode())
                now[5] = len(text)
                if reply_start is not None:
                    trained = unescaped(text[reply_start:reply_end])
                    now[3] += len(trained)
                    now[4].update(trained.encode())
                    now[6] += 1
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([row()], schema=schema)

    return examples.select(F.col("conv_id").cast("long"), "text", "reply_start", "reply_end").mapInArrow(digest, DIGESTS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into examples and read the result back."""
    return read_back(chat_examples(conversations))
