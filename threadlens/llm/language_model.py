"""Language-model scores of documents: how likely a text is, given the corpus.

A causal self-attention model (``attention``) is trained on subword ids of the corpus and
then reads every text whole, in windows that overlap by the model's context, so each token
is scored once. Texts are lower-cased (A-Z) and taken as words between white space, each
encoded by a public byte-level vocabulary that is given, not trained.

Everything is learned on the cluster, from every token of every training text. The model
sets out from parameters that one task finds on a bounded number of windows. Then all tasks
go on from there, each with its own texts, and their parameters are averaged. This is done
``ROUNDS`` times, each time with other texts, until all have been read whole.

Beside the model's score there is a base to hold it against: words drawn independently by
their smoothed counts.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import attention
from .attention import BLOCK, CONTEXT, WINDOW
from .ordering import frozen
from .words import text_slices

#: Subwords with an embedding of their own, and words whose counts every task holds. The
#: other subwords share the last rank; the other words' counts are joined.
RANKS, HELD_WORDS = 4096, 200_000
#: Windows and steps that the parameters to set out from are found with.
FIRST_WINDOWS, FIRST_STEPS = 32_000, 1500
#: One place in so many words may begin such a window: about a block of tokens.
PLACE_WORDS = 12
#: Parts of the corpus after each of which parameters are averaged, and windows of a step.
ROUNDS, STEP_WINDOWS = 4, 256

#: How the vocabulary's encoder splits a text before it looks for subwords.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Stands for the end of a text in word counts; no word contains white space.
_END = b"\n"
#: Bytes of text worked on at once, words of a cache, bytes of a word that are encoded at once.
_SLICE, _CACHED, _LONG = 1 << 20, 500_000, 256


def words_of(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case."""
    return (text or b"").translate(_LOWER).split()


class Encoder:
    """Subword ids of words. ``vocabulary``: lines of a base64 token and its id."""

    def __init__(self, vocabulary: bytes):
        tokens = {base64.b64decode(token): int(k) for token, k in map(bytes.split, vocabulary.splitlines())}
        self.size = max(tokens.values()) + 1
        self._encode = tiktoken.Encoding("given", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self._begins = np.zeros(self.size, bool)
        self._begins[[k for token, k in tokens.items() if token.startswith(b" ")]] = True

    def _one(self, word: bytes) -> list[int]:
        text = " " + word.decode("utf-8", "replace")
        return [k for at in range(0, len(text), _LONG) for k in self._encode(text[at : at + _LONG])]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids, one after another, and each word's number of ids."""
        text = b" ".join(words).decode("utf-8", "replace")
        # Only words of a usual kind give the same ids together as alone.
        if words and len(text.split()) == len(words) and max(map(len, words)) <= _LONG:
            ids = np.array(self._encode(" " + text))
            begins = np.flatnonzero(self._begins[ids])
            if len(begins) == len(words):
                return ids, np.diff(begins, append=len(ids))
        each = [self._one(word) for word in words]
        return np.array([k for ids in each for k in ids], int), np.array([len(ids) for ids in each], int)


_encoder: tuple[int, Encoder] | None = None


def encoder(vocabulary: bytes) -> Encoder:
    """The vocabulary's encoder, built once per process."""
    global _encoder
    key = crc32(vocabulary)
    if _encoder is None or _encoder[0] != key:
        _encoder = (key, Encoder(vocabulary))
    return _encoder[1]


# ------------------------------------------------------------------ counts


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's words, given out whenever there are many different ones."""
    counts: Counter[bytes] = Counter()
    out = lambda: pa.record_batch({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})
    for rows in text_slices(batches, _SLICE):
        counts[_END] += rows.num_rows
        for text in rows.column("text").to_pylist():
            counts.update(words_of(text))
        if len(counts) > _CACHED:
            yield out()
            counts.clear()
    counts = +counts
    yield out()


def _subword_counts(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    encode = encoder(vocabulary)
    counts = np.zeros(encode.size)
    for batch in batches:
        pairs = [(w, n) for w, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()) if w != _END]
        ids, sizes = encode([w for w, _ in pairs])
        counts += np.bincount(ids, np.repeat([float(n) for _, n in pairs], sizes), encode.size)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"id": pa.array(used, pa.int32()), "n": pa.array(counts[used].astype(np.int64))})


class Ranks:
    """Subword ids by rank: 0 is the end of a text, the last one stands for all rare ids."""

    def __init__(self, counts: np.ndarray, texts: int):
        often = np.argsort(-counts, kind="stable")[: RANKS - 2]
        often = often[counts[often] > 0]
        self.rare = len(often) + 1
        self.of_id = np.full(len(counts), self.rare, np.int16)
        self.of_id[often] = np.arange(1, self.rare)
        others = np.where(self.of_id == self.rare, counts + 1.0, 0)
        total = max(others.sum(), 1)
        self.shares = np.r_[texts + 1, counts[often], total] / (texts + 1 + counts[often].sum() + total)
        #: Log chance of an id among those that share its rank.
        self.inside = np.where(others > 0, np.log(np.maximum(others, 1) / total), 0)


# ------------------------------------------------------------------ words to subwords


class _Known:
    """What is known of words: subword ranks and counts. Each word is looked up once."""

    def __init__(self, vocabulary: bytes, ranks: Ranks, held: dict[bytes, int]):
        self.encode, self.ranks, self.held = encoder(vocabulary), ranks, held
        self._clear()

    def _clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.subwords = np.zeros(0, np.int16)
        self.begin = self.size = self.count = np.zeros(0, np.int64)
        self.rare = np.zeros(0)

    def places(self, words: list[bytes]) -> np.ndarray:
        if len(self.place) > _CACHED:
            self._clear()
        new = list(set(words) - self.place.keys())
        if new:
            ids, sizes = self.encode(new)
            first = len(self.place)
            self.place.update(zip(new, range(first, first + len(new))))
            ends = np.cumsum(sizes)
            inside = np.r_[0.0, np.cumsum(self.ranks.inside[ids])]
            self.begin = np.r_[self.begin, ends - sizes + len(self.subwords)]
            self.size = np.r_[self.size, sizes]
            self.rare = np.r_[self.rare, inside[ends] - inside[ends - sizes]]
            self.count = np.r_[self.count, [self.held.get(w, -1) for w in new]]
            self.subwords = np.r_[self.subwords, self.ranks.of_id[ids]]
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def subwords_at(self, places: np.ndarray) -> np.ndarray:
        return self.subwords[_runs(self.begin[places], self.size[places])]


def _runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, ``sizes`` of them, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


def _sums_of(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values, len(sizes))


# ------------------------------------------------------------------ learning


def _draws(text: bytes, places: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that depend on the text and the place alone."""
    mixed = (places.astype(np.uint64) + np.uint64(crc32(text) + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(11)).astype(np.float64) / 2.0**53


def _windows(batches: Iterator[pa.RecordBatch], vocabulary: bytes, ranks: Ranks, share: float) -> Iterator[pa.RecordBatch]:
    """Windows (16-bit ranks) at random places of the texts, a ``share`` of all places."""
    known = _Known(vocabulary, ranks, {})
    for rows in text_slices(batches, _SLICE):
        found, near, sizes = [], [], []
        for text in rows.column("text").to_pylist():
            words = words_of(text)
            places = np.arange(0, len(words) + 1, PLACE_WORDS)
            for place in places[_draws(text or b"", places) < share]:
                before, after = words[max(0, place - CONTEXT - 1) : place], words[place : place + BLOCK]
                near += before + after
                sizes += len(before), len(after)
        places = known.places(near)
        subwords = known.subwords_at(places)
        ends = np.cumsum(_sums_of(known.size[places], np.array(sizes, int))).astype(int)
        begin = 0
        for middle, end in ends.reshape(-1, 2).tolist():
            before, after = subwords[begin:middle][-CONTEXT - 1 :], subwords[middle:end][:BLOCK]
            window = np.zeros(WINDOW, np.int16)
            window[CONTEXT + 1 - len(before) : CONTEXT + 1] = before
            window[CONTEXT + 1 : CONTEXT + 1 + len(after)] = after
            window[CONTEXT + 2 + len(after) :] = -1
            found.append(window.tobytes())
            begin = end
        yield pa.record_batch({"window": pa.array(found, pa.binary())})


def _laid_out(subwords: np.ndarray, sizes: np.ndarray, after: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that predict each token of the texts once, their ends included.

    Returns all windows of one long row, the places of those to take, and their number for
    each text. ``after`` fills what a text's last window has left after its end."""
    blocks = -(-(sizes + 1) // BLOCK)
    lengths = CONTEXT + 1 + blocks * BLOCK
    begins = np.cumsum(lengths) - lengths
    stream = np.zeros(lengths.sum(), np.int64)  # 0: before the beginning and at the end
    stream[_runs(begins + CONTEXT + 1, sizes)] = subwords
    ends = begins + CONTEXT + 1 + sizes
    stream[_runs(ends + 1, begins + lengths - ends - 1)] = after
    rows = np.repeat(begins, blocks) + _runs(np.zeros(len(sizes), int), blocks) * BLOCK
    return np.lib.stride_tricks.sliding_window_view(stream, WINDOW), rows, blocks


_CELLS = 1 << 14


def _pieces(p: attention.Parameters, weight: int) -> pa.RecordBatch:
    """The parameters times ``weight``, in pieces."""
    cells = np.concatenate([x.ravel() for x in p.values()]).astype(np.float64) * weight
    pieces = [cells[k : k + _CELLS].tobytes() for k in range(0, len(cells), _CELLS)]
    return pa.record_batch(
        {
            "piece": pa.array(range(len(pieces)), pa.int32()),
            "weight": pa.array([weight] * len(pieces), pa.int64()),
            "cells": pa.array(pieces, pa.binary()),
        }
    )


def _begun(batches: Iterator[pa.RecordBatch], p: attention.Parameters, steps: int) -> Iterator[pa.RecordBatch]:
    """Parameters to set out from, found on all windows of a task."""
    found = [x for batch in batches for x in batch.column("window").to_pylist()]
    if found:
        windows = np.frombuffer(b"".join(found), np.int16).reshape(-1, WINDOW)
        yield _pieces(attention.learn(p, windows, steps, (0.01, 0.002)), len(windows))


def _learned(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, ranks: Ranks, p: attention.Parameters, rate: float
) -> Iterator[pa.RecordBatch]:
    """A task's parameters after it has learned from each token of its texts once."""
    known, learner, draw, seen = _Known(vocabulary, ranks, {}), attention.Learner(p), np.random.default_rng(0), 0
    for rows in text_slices(batches, _SLICE):
        if not rows.num_rows:
            continue
        texts = [words_of(text) for text in rows.column("text").to_pylist()]
        places = known.places([word for text in texts for word in text])
        sizes = _sums_of(known.size[places], np.array([len(words) for words in texts])).astype(int)
        windows, at, _ = _laid_out(known.subwords_at(places), sizes, -1)
        for own in np.array_split(draw.permutation(at), -(-len(at) // STEP_WINDOWS)):
            learner.step(windows[own], rate)
        seen += len(at)
    if seen:
        yield _pieces(learner.p, seen)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the tasks' pieces, one after another, so a task holds one sum for each."""
    sums: dict[int, np.ndarray] = {}
    weights: Counter[int] = Counter()
    for batch in batches:
        for piece, weight, cells in zip(*(c.to_pylist() for c in batch.columns)):
            weights[piece] += weight
            sums[piece] = sums.get(piece, 0) + np.frombuffer(cells)
    yield pa.record_batch(
        {
            "piece": pa.array(list(sums), pa.int32()),
            "weight": pa.array([weights[k] for k in sums], pa.int64()),
            "cells": pa.array([x.tobytes() for x in sums.values()], pa.binary()),
        }
    )


_PIECES = "piece int, weight bigint, cells binary"


def _mean(learned: DataFrame, p: attention.Parameters) -> attention.Parameters:
    """The mean of what all tasks made of ``p``. The driver gets one set of parameters."""
    pieces = sorted(learned.repartition("piece").mapInArrow(_added, _PIECES).collect())
    if not pieces:
        return p
    cells = np.concatenate([np.frombuffer(r["cells"]) / r["weight"] for r in pieces]).astype(np.float32)
    ends = np.cumsum([x.size for x in p.values()])
    return {name: part.reshape(p[name].shape) for name, part in zip(p, np.split(cells, ends[:-1]))}


def train(texts: DataFrame, vocabulary: bytes, ranks: Ranks, words: int) -> attention.Parameters:
    """The model's parameters, learned from all of ``texts`` (``text`` as binary; ``words`` in all)."""
    texts = texts.select("text")
    share = FIRST_WINDOWS * PLACE_WORDS / max(1, words)
    windows = texts.mapInArrow(partial(_windows, vocabulary=vocabulary, ranks=ranks, share=share), "window binary")
    p = attention.start(ranks.shares)
    p = _mean(windows.repartition(1).mapInArrow(partial(_begun, p=p, steps=FIRST_STEPS), _PIECES), p)
    for k in range(ROUNDS):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k)
        learn = partial(_learned, vocabulary=vocabulary, ranks=ranks, p=p, rate=0.002 * (1 - k / ROUNDS))
        p = _mean(own.mapInArrow(learn, _PIECES), p)
    return p


# ------------------------------------------------------------------ scoring


def log_chances(reader: attention.Reader, subwords: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log chance of each text, given its ranks and their number; its end included."""
    windows, rows, blocks = _laid_out(subwords, sizes, 0)
    chances = np.concatenate([reader.log_chances(windows[rows[k : k + 512]]).ravel() for k in range(0, len(rows), 512)])
    first = (np.cumsum(blocks) - blocks) * BLOCK
    return _sums_of(chances[_runs(first, sizes + 1)], sizes + 1)


def _scores(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, ranks: Ranks, held: dict[bytes, int], p: attention.Parameters
) -> Iterator[pa.RecordBatch]:
    known, reader = _Known(vocabulary, ranks, held), attention.Reader(p)
    for rows in text_slices(batches, _SLICE):
        if not rows.num_rows:
            continue
        texts = [words_of(text) for text in rows.column("text").to_pylist()]
        lengths = np.array([len(words) for words in texts])
        words = [word for text in texts for word in text]
        places = known.places(words)
        sizes, counts = known.size[places], known.count[places]
        model = log_chances(reader, known.subwords_at(places), _sums_of(sizes, lengths).astype(int)) + _sums_of(known.rare[places], lengths)
        other = np.flatnonzero(counts < 0)
        offsets = np.r_[0, np.cumsum(_sums_of(counts < 0, lengths))]
        yield pa.record_batch(
            {
                "doc_id": rows.column("doc_id"),
                "n_tokens": pa.array(lengths + 1),
                "held_words": pa.array(_sums_of(counts > 0, lengths).astype(int)),
                "held_logs": pa.array(_sums_of(np.log10(np.maximum(counts, 0) + 1.0), lengths)),
                "others": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([words[k] for k in other], pa.binary())),
                "score": pa.array(model / np.log(10)),
            }
        )


def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, by checksum, that nothing is learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(7)) == 2


def language_scores(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Model and base score (log10 of the text's probability) of every row of ``docs``.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. A NULL text is an empty
    one, whose score is that of its end alone. Rows without an id are scored, not learned
    from, and not held out. Repeated rows are scored each, and learned from each. Without any text to learn from, all
    subwords are about equally likely.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    learned = texts.where(~held_out(F.col("doc_id")))
    counts = frozen(
        learned.select("text").mapInArrow(_word_counts, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    )
    tokens, vocabulary_size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    held = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()}
    ends = held.get(_END, 0) or sum(r["n"] for r in counts.where(F.col("word") == F.lit(_END)).collect())

    subwords = np.zeros(encoder(vocabulary).size)
    # At most one row for each id of the vocabulary.
    for k, n in counts.mapInArrow(partial(_subword_counts, vocabulary=vocabulary), "id int, n bigint").groupBy("id").agg(F.sum("n")).collect():
        subwords[k] = n
    ranks = Ranks(subwords, ends)
    p = train(learned, vocabulary, ranks, tokens - ends)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = frozen(
        texts.mapInArrow(
            partial(_scores, vocabulary=vocabulary, ranks=ranks, held=held, p=p),
            f"doc_id {id_type}, n_tokens bigint, held_words bigint, held_logs double, others array<binary>, score double",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("other_words"), F.sum(F.log10(F.col("n") + 1)).alias("other_logs"))
    )
    end_known, end_log = int(ends > 0), float(np.log10(ends + 1))
    return scored.join(others, "row", "left").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "n_tokens",
        (F.col("held_words") + F.coalesce("other_words", F.lit(0)) + end_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("held_logs")
            + F.coalesce("other_logs", F.lit(0.0))
            + F.lit(end_log)
            - F.col("n_tokens") * F.lit(float(np.log10(tokens + vocabulary_size + 1)))
        ).alias("base_score"),
        "score",
    )


def document_language_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Language-model score of every document, learned from those that are not held out.

    ``vocabulary``: a file of base64 tokens and ids, by default one of ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return language_scores(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
