"""Chat formatting for training, with a loss mask aligned to token offsets.

A conversation is rendered as one text and encoded once. The encoder reports each token's
place in that text, and a binary search over these places finds the tokens of every
assistant turn, which are the ones to learn from.

A turn is rendered as ``<|turn|>role<|text|>text<|end|>``. The three marks are single
tokens, so no token spans a mark and a text. Inside roles and texts, ``<|`` never occurs:
a backslash is put between the two characters, and one more where backslashes already
stand there. ``parse`` undoes this exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"

_OPENED = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _OPENED.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where in it the texts to learn from stand."""
    parts, at, learned = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), learned


def parse(formatted: str) -> list[Turn]:
    """The turns that ``render`` was given."""
    turns = (turn.removesuffix(END).split(TEXT, 1) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Tokenizer:
    encoder = Tokenizer.from_str(vocabulary)
    encoder.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in MARKS])
    encoder.post_processor = processors.ByteLevel(trim_offsets=False)  # blanks belong to their tokens
    return encoder


def _under_mask(starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[dict[str, int]]:
    """Runs of text that the masked tokens cover; a character split into tokens counts once."""
    runs: list[dict[str, int]] = []
    for start, end in zip(starts[mask].tolist(), ends[mask].tolist()):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(end, runs[-1]["end"])
        else:
            runs.append({"start": start, "end": end})
    return runs


def _format(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    run = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        texts, tokens, masks, runs = [], [], [], []
        for turns in batch.column("turns"):
            text, learned = render([(t["role"] or "", t["text"] or "") for t in turns.as_py()])
            encoded = encoder.encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
            mask = np.zeros(len(starts), bool)
            for start, end in learned:
                mask[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = True
            texts.append(text)
            tokens.append(encoded.ids)
            masks.append(mask)
            runs.append(_under_mask(starts, ends, mask))
        yield pa.record_batch(
            {
                "conv_id": batch.column("conv_id"),
                "formatted": pa.array(texts, pa.string()),
                "tokens": pa.array(tokens, pa.list_(pa.int32())),
                "loss_mask": pa.array(masks, pa.list_(pa.bool_())),
                "loss_spans": pa.array(runs, pa.list_(run)),
            }
        )


def format_chats(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One training example per conversation.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``, a row per turn; ``vocabulary``: the
    JSON text of a byte-level tokenizer, which is sent to the executors. Returns ``conv_id``,
    ``formatted``, its ``tokens``, their ``loss_mask``, and ``loss_spans``, the places in
    ``formatted`` under the mask.

    Turns are ordered by number, NULL first, then role and text; repeated rows stay. A NULL
    role or text is an empty one. Rows without a ``conv_id`` form one conversation.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return gathered.mapInArrow(
        partial(_format, vocabulary=vocabulary),
        f"conv_id {id_type}, formatted string, tokens array<int>, loss_mask array<boolean>, "
        "loss_spans array<struct<start: int, end: int>>",
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns = parse(text)
            learned = [unescape(text[s["start"] : s["end"]]) for s in spans]
            rows.append(
                (
                    len(turns),
                    sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                    sum(map(len, learned)),
                    sha256("".join(learned).encode()).hexdigest(),
                    len(text),
                )
            )
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        columns = dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, ())
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.record_batch(
            {"conv_id": batch.column("conv_id")}
            | {name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types)}
        )


def read_back(chats: DataFrame) -> DataFrame:
    """What a reader finds in formatted chats: digests of all turns and of the text under the mask."""
    id_type = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _read_back,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )
