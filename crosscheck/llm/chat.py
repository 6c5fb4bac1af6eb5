"""Chat transcripts as token sequences with a loss mask.

Every turn is encoded in pieces (role, text) that never contain reserved ids;
the ids that open and close a turn are spliced in between. Control strings that
occur in a text are escaped before encoding, so decoding a sequence shows
exactly the turns that went in. Which tokens count for the loss follows from
the prefix sums of the piece lengths.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, END = "<|im_start|>", "<|im_end|>"
#: "<|" opens every control string; a text's own gets one backslash more than it has.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

FORMATTED = "conv_id long, position long, token_start long, ids array<int>, loss_start int, loss_end int"


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


class ChatTokenizer:
    """A lossless byte-level tokenizer with two reserved ids after its vocabulary."""

    def __init__(self, path: str):
        self.base = Tokenizer.from_file(path)
        self.base.encode_special_tokens = True
        self.start = self.base.get_vocab_size()
        self.end = self.start + 1

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.base.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids) -> str:
        """Text of a sequence, reserved ids shown as their control strings."""
        out, run = [], []
        for i in ids:
            if i < self.start:
                run.append(i)
                continue
            out += [self.base.decode(run, skip_special_tokens=False), START if i == self.start else END]
            run = []
        return "".join([*out, self.base.decode(run, skip_special_tokens=False)])


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ordered(rows: DataFrame, *order: str) -> DataFrame:
    """Whole conversations per partition, each in order; a long one streams through, it is never held."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def numbered(rows: DataFrame) -> DataFrame:
    return rows.withColumn("conv_id", F.col("conv_id").cast("long"))


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per turn of the formatted conversations, in reading order by ``position``.

    ``token_start`` is the turn's offset in its conversation's token sequence,
    ``ids`` its tokens, and tokens ``loss_start`` to ``loss_end`` of them (none
    unless the role is "assistant") are trained on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    NULL text or role is formatted as empty. Turns sort by number, a missing
    number first; equal numbers sort by role and text, and repeated rows all
    stay. Rows without conv_id form one conversation.
    """
    path = tokenizer or tokenizer_path()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = ChatTokenizer(path)
        line_end = chat.encode(["\n"])[0]
        for b in batches:
            heads = chat.encode([escape(r) + "\n" for r in b.role])
            bodies = chat.encode([escape(t) for t in b.text])
            # Prefix sums over the pieces: start id, head, text, end id, line end.
            cuts = [list(accumulate((1, len(h), len(t), 1, len(line_end)))) for h, t in zip(heads, bodies)]
            loss = [(c[1], c[2]) if role == "assistant" else (0, 0) for c, role in zip(cuts, b.role)]
            yield b[["conv_id", "turn", "role", "text"]].assign(
                ids=[[chat.start, *h, *t, chat.end, *line_end] for h, t in zip(heads, bodies)],
                loss_start=[a for a, _ in loss],
                loss_end=[z for _, z in loss],
            )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position, tokens = None, 0, 0
        for b in batches:
            positions, starts = [], []
            for conv, ids in zip(b.conv_id.astype(object).where(b.conv_id.notna(), "none"), b["ids"]):
                if conv != current:
                    current, position, tokens = conv, 0, 0
                positions.append(position)
                starts.append(tokens)
                position, tokens = position + 1, tokens + len(ids)
            yield b.assign(position=positions, token_start=starts)[["conv_id", "position", "token_start", "ids", "loss_start", "loss_end"]]

    # Numbers travel as text, because pandas rounds large ones in a column with missing values.
    plain = turns.select(
        F.col("conv_id").cast("long").cast("string").alias("conv_id"),
        F.col("turn").cast("long").cast("string").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    encoded = plain.mapInPandas(
        encode, "conv_id string, turn string, role string, text string, ids array<int>, loss_start int, loss_end int"
    )
    by_turn = ordered(encoded.withColumn("turn", F.col("turn").cast("long")), "turn", "role", "text").drop("turn", "role", "text")
    return numbered(by_turn.mapInPandas(place, FORMATTED.replace("conv_id long", "conv_id string")))


def digest_conversations(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Read formatted conversations back and summarise each in one row.

    ``turns_sha256`` hashes role, line end, text, line end per turn,
    ``loss_sha256`` the unescaped text under the loss mask; a conversation that
    lost or changed a character on the way shows another hash.
    """
    path = tokenizer or tokenizer_path()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = ChatTokenizer(path)
        current = None

        def row():
            key, turns, sha, loss, loss_sha, chars = current
            return (key, turns, sha.hexdigest(), loss, loss_sha.hexdigest(), chars)

        for b in batches:
            done = []
            for key, ids, start, end in zip(b.conv_id, b["ids"], b.loss_start, b.loss_end):
                if current is None or key != current[0]:
                    if current:
                        done.append(row())
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                shown = chat.decode(ids)
                role, _, text = shown[len(START) : -len(END) - 1].partition("\n")
                trained = unescape(chat.decode(ids[start:end]))
                current[1] += 1
                current[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(shown)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([row()], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    as_text = formatted.withColumn("conv_id", F.col("conv_id").cast("string"))
    return numbered(
        ordered(as_text, "position").mapInPandas(
            read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
        )
    )
