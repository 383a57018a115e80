"""Collocations: phrases whose words stand together more often than chance would have them.

Phrases are counted by sorting suffixes. From every word on, up to ``MOST_WORDS`` words are
sent to a task that its leading words name, so all occurrences of a phrase meet in one task.
There, a multikey three-way quicksort orders pointers to these suffixes one word at a time,
down to the greatest depth: a partition whose words are all equal is a phrase, and its size
is the phrase's count. Partitions below the least count are abandoned.

Earlier counts keep the work small and even. A suffix goes on only while each word and each
pair of neighbours is frequent enough for a phrase; two filters of fixed size tell. Both let
some others through, which costs a little and changes nothing. And a suffix is routed by all
its words up to the first one that is not very common, so no task gets all that follows "of
the". Phrases of very common words alone are counted where they stand, and the counts added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .ordering import frozen
from .words import text_slices

MOST_WORDS, LEAST_COUNT, LISTED = 5, 100, 2000
#: A phrase is dropped for a longer one that has at least so many percent of its count.
COVERED_PERCENT = 100
NO_LANGUAGE = "und"

#: Words for one counting task; occurrences that make a word very common, or one in so many of all words.
TASK_WORDS, COMMON, MOST_COMMON = 4_000_000, 250_000, 1_000_000
#: Bits of the filter of words that are frequent enough.
FILTER_BITS = 1 << 26

_SLICE, _HELD = 4 << 20, 500_000
_BREAK = b"."
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + b"......... ")


def words_of(texts: list[bytes | None]) -> list[bytes]:
    """The lower-cased words of the texts, with ``_BREAK`` between the pieces that no phrase crosses."""
    joined = b".".join(text or b"" for text in texts)
    return joined.translate(_PLAIN).replace(_BREAK, b" . ").split()


def _by_language(rows: pa.RecordBatch) -> dict[str, list[bytes]]:
    texts = defaultdict(list)
    for language, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
        texts[language].append(text)
    return {language: words_of(own) for language, own in texts.items()}


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = defaultdict(Counter)

    def out() -> Iterator[pa.RecordBatch]:
        for language, own in counts.items():
            del own[_BREAK]
            yield pa.record_batch(
                {
                    "lang": pa.array([language] * len(own), pa.string()),
                    "phrase": pa.array(list(own), pa.binary()).cast(pa.string()),
                    "n": pa.array(list(own.values()), pa.int64()),
                }
            )
        counts.clear()

    for rows in text_slices(batches, _SLICE):
        for language, words in _by_language(rows).items():
            counts[language].update(words)
        if sum(map(len, counts.values())) > _HELD:
            yield from out()
    yield from out()


# ------------------------------------------------------------------ routing


def word_hash(language: str, word: bytes) -> int:
    """Equal to Spark's ``xxhash64(language, word)``, but without sign."""
    return xxh64_intdigest(word, xxh64_intdigest(language, 42))


def _filter(found: DataFrame) -> np.ndarray:
    """The filter with the bits ``bit`` of ``found``, 64 to a number. Its size is fixed, so it can go to every task."""
    rows = (
        found.groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _numbered(language: str, words: list[bytes], frequent: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words, their hashes, and the text as their numbers; 0 for a break or a rare word."""
    numbers = {_BREAK: 0}
    numbers.update(zip(set(words) - numbers.keys(), range(1, len(words) + 1)))
    names = list(numbers)
    hashes = np.array([word_hash(language, w) for w in names], np.uint64)
    usable = _holds(frequent, hashes)
    usable[0] = False
    text = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    return names, hashes, np.where(usable[text], text, 0)


def _pair_slots(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two usable words stand together, and a 32-bit hash of the two."""
    at = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
    return at, _mixed(hashes, np.c_[text[at], text[at + 1]]) >> np.uint64(32)


def _pair_counts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, tasks: int) -> Iterator[pa.RecordBatch]:
    """For each task, a range of pair hashes with their counts. The hashes are sorted, and
    their differences stored byte by byte, which compresses well."""

    def out(slots: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *slots]), return_counts=True)
        edges = np.searchsorted(found, np.arange(tasks + 1) * 2**32 // tasks)
        rows = [
            {
                "task": task,
                "slots": np.diff(found[a:b], prepend=np.uint64(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
                "counts": counts[a:b].astype(np.uint32).tobytes(),
            }
            for task, (a, b) in enumerate(zip(edges, edges[1:]))
            if a < b
        ]
        return pa.RecordBatch.from_pylist(rows, pa.schema([("task", pa.int32()), ("slots", pa.binary()), ("counts", pa.binary())]))

    held: list[np.ndarray] = []
    for rows in text_slices(batches, _SLICE):
        for language, words in _by_language(rows).items():
            _, hashes, text = _numbered(language, words, frequent)
            held.append(_pair_slots(hashes, text)[1])
        if sum(map(len, held)) > TASK_WORDS:
            yield out(held)
            held = []
    yield out(held)


def _frequent_pairs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``bit`` of each pair hash that occurs ``least`` times or more."""
    slots, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for row in batch.to_pylist():
            bytes_of = np.frombuffer(row["slots"], np.uint8).reshape(4, -1).T
            slots.append(np.cumsum(np.ascontiguousarray(bytes_of).view("<u4").ravel(), dtype=np.int64))
            counts.append(np.frombuffer(row["counts"], np.uint32).astype(np.int64))
    slots, counts = np.concatenate(slots), np.concatenate(counts)
    order = np.argsort(slots)
    slots, counts = slots[order], counts[order]
    first = np.flatnonzero(np.diff(slots, prepend=-1))
    found = slots[first][np.add.reduceat(counts, first) >= least] if len(slots) else slots
    yield pa.record_batch({"bit": pa.array(found % FILTER_BITS, pa.int64())})


def _equal_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each different row, and how often it occurs."""
    key = np.zeros(len(table), np.int64)
    for column in table.T:
        _, first, key, counts = np.unique(key * (table.max(initial=0) + 1) + column, return_index=True, return_inverse=True, return_counts=True)
    return first, counts


def _routed(
    batches: Iterator[pa.RecordBatch], frequent: np.ndarray, pairs: np.ndarray, common: frozenset[tuple[str, bytes]], tasks: int
) -> Iterator[pa.RecordBatch]:
    """For each task, suffixes as rows of word numbers (0: none) with the numbered words.

    ``counts`` is NULL for suffixes. Otherwise the rows are whole phrases of very common
    words, and ``counts`` says how often each occurred."""
    for rows in text_slices(batches, _SLICE):
        for language, words in _by_language(rows).items():
            names, hashes, text = _numbered(language, words, frequent)
            very = np.array([(language, w) in common for w in names])
            at, slots = _pair_slots(hashes, text)
            goes_on = np.zeros(len(text) + MOST_WORDS, bool)
            goes_on[at[_holds(pairs, slots)]] = True
            at = np.flatnonzero(goes_on)
            whole = np.logical_and.accumulate([goes_on[at + k] for k in range(MOST_WORDS - 1)]).T
            text = np.r_[text, np.zeros(MOST_WORDS, np.int32)]
            suffixes = text[at[:, None] + np.arange(MOST_WORDS)] * np.c_[np.ones(len(at), bool), whole]

            leading = np.logical_and.accumulate(very[suffixes] & (suffixes > 0), axis=1)
            for size in range(2, MOST_WORDS + 1):
                phrases = suffixes[leading[:, size - 1], :size]
                if len(phrases):
                    first, counts = _equal_rows(phrases)
                    phrases = np.pad(phrases[first], ((0, 0), (0, MOST_WORDS - size)))
                    yield from _dealt(language, names, phrases, _mixed(hashes, phrases) % np.uint64(tasks), counts)
            mixed = leading.sum(axis=1) < (suffixes > 0).sum(axis=1)
            suffixes, leading = suffixes[mixed], leading[mixed]
            # The words up to the first that is not very common.
            lead = suffixes * np.c_[np.ones(len(suffixes), bool), leading[:, :-1]]
            yield from _dealt(language, names, suffixes, _mixed(hashes, lead) % np.uint64(tasks), None)


def _mixed(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for each row of word numbers, the same in every task."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = np.where(column > 0, (out ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15), out)
        out ^= out >> np.uint64(31)
    return out


def _dealt(language: str, names: list[bytes], rows: np.ndarray, tasks: np.ndarray, counts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    order = np.argsort(tasks, kind="stable")
    found, begins = np.unique(tasks[order], return_index=True)
    out, own_numbers = [], np.zeros(len(names), np.int64)
    for task, begin, end in zip(found, begins, np.r_[begins[1:], len(order)].astype(int)):
        own = rows[order[begin:end]]
        used = np.zeros(len(names), bool)
        used[own] = True
        used[0] = False
        used = np.flatnonzero(used)
        own_numbers[used] = np.arange(1, len(used) + 1)
        out.append(
            {
                "task": int(task),
                "lang": language,
                "words": b" ".join([names[k] for k in used]),
                "rows": own_numbers[own].astype(_number_type(len(used))).tobytes(),
                "counts": None if counts is None else counts[order[begin:end]].astype(np.int64).tobytes(),
            }
        )
    if out:
        yield pa.RecordBatch.from_pylist(out, _ROUTED)


def _number_type(words: int) -> type:
    return np.uint16 if words < 1 << 16 else np.uint32


_ROUTED = pa.schema([("task", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("rows", pa.binary()), ("counts", pa.binary())])
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


# ------------------------------------------------------------------ sorting


def frequent_prefixes(suffixes: np.ndarray, least: int, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """A row with the prefix, its length and its count, for each prefix with ``least`` rows or more.

    Multikey three-way quicksort of row pointers. 0 ends a suffix. Given are prefixes of two
    words or more that hold a word outside ``common``, a mask by word number."""
    stack = [(np.arange(len(suffixes)), 0, True)]
    while stack:
        own, depth, only_common = stack.pop()
        if len(own) < least:
            continue
        keys = suffixes[own, depth]
        pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
        equal = own[keys == pivot]
        stack += [(own[keys < pivot], depth, only_common), (own[keys > pivot], depth, only_common)]
        if pivot and len(equal) >= least:
            still_common = only_common and bool(common[pivot])
            if depth and not still_common:
                yield int(equal[0]), depth + 1, len(equal)
            if depth + 1 < suffixes.shape[1]:
                stack.append((equal, depth + 1, still_common))


def _phrase_counts(batches: Iterator[pa.RecordBatch], common: frozenset[tuple[str, bytes]], least: int) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase``, ``size`` and ``n`` of the frequent phrases among a task's suffixes."""
    numbers: dict[tuple[str, bytes], int] = {("", b""): 0}
    suffixes, phrases, counts = [np.zeros((0, MOST_WORDS), np.int32)], [np.zeros((0, MOST_WORDS), np.int32)], [np.zeros(0, np.int64)]
    for batch in batches:
        for row in batch.to_pylist():
            words = row["words"].split(b" ")
            own = np.array([0, *(numbers.setdefault((row["lang"], w), len(numbers)) for w in words)], np.int32)
            table = own[np.frombuffer(row["rows"], _number_type(len(words))).reshape(-1, MOST_WORDS)]
            if row["counts"] is None:
                suffixes.append(table)
            else:
                phrases.append(table)
                counts.append(np.frombuffer(row["counts"], np.int64))
    names = list(numbers)
    table, found = np.concatenate(suffixes), []
    suffixes.clear()
    for row, size, n in frequent_prefixes(table, least, np.array([name in common for name in names])):
        found.append((table[row, :size].tolist(), n))
    table, counts = np.concatenate(phrases), np.concatenate(counts)
    if len(table):
        order = np.lexsort(table.T)
        table, counts = table[order], counts[order]
        first = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]).any(axis=1)])
        totals = np.add.reduceat(counts, first)
        found += [([k for k in table[at].tolist() if k], n) for at, n in zip(first[totals >= least], totals[totals >= least].tolist())]
    yield pa.RecordBatch.from_pylist(
        [{"lang": names[own[0]][0], "phrase": b" ".join(names[k][1] for k in own).decode(), "size": len(own), "n": n} for own, n in found],
        _COUNTED,
    )


# ------------------------------------------------------------------ scores


def phrase_counts(texts: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of 2 to ``MOST_WORDS`` words with ``least`` occurrences or more.

    ``texts``: ``lang`` and ``text`` as binary. ``words``: ``lang``, ``phrase`` and ``n`` of every word."""
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most MOST_COMMON words, by the second bound.
    common = words.where(F.col("n") > max(COMMON, total // MOST_COMMON)).select("lang", F.col("phrase").cast("binary")).collect()
    common = frozenset((r[0], bytes(r[1])) for r in common)
    tasks = max(1, -(-total // TASK_WORDS))
    often = words.where(F.col("n") >= least)
    frequent = _filter(often.select(F.pmod(F.xxhash64("lang", "phrase"), F.lit(FILTER_BITS)).alias("bit")))
    pair_counts = texts.mapInArrow(partial(_pair_counts, frequent=frequent, tasks=tasks), "task int, slots binary, counts binary")
    pairs = _filter(pair_counts.repartitionById(tasks, "task").mapInArrow(partial(_frequent_pairs, least=least), "bit bigint"))
    routed = texts.mapInArrow(
        partial(_routed, frequent=frequent, pairs=pairs, common=common, tasks=tasks),
        "task int, lang string, words binary, rows binary, counts binary",
    )
    return routed.repartitionById(tasks, "task").mapInArrow(
        partial(_phrase_counts, common=common, least=least), "lang string, phrase string, size int, n bigint"
    )


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """Each language's ``listed`` strongest collocations, by rank.

    ``docs``: ``text`` and ``lang``; other columns are ignored. NULL texts are empty and a
    NULL language is ``und``. Repeated rows count each. A phrase of 2 to ``MOST_WORDS`` words
    occurs ``a`` times, the parts of its weakest cut ``l`` and ``r`` times, and its language
    has ``n`` words. Its score is ``1000 * a * n / (l * r)``, rounded down. Equal scores rank
    by ``a``, then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = frozen(
        texts.mapInArrow(_word_counts, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    )
    phrases = frozen(phrase_counts(texts, words, least))
    counts = words.where(F.col("n") >= least).unionByName(phrases.drop("size"))

    parts = F.split("phrase", " ")
    part = lambda begin, size: F.array_join(F.slice(parts, begin, size), " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut",
        part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"),
    )
    side = lambda key, name: counts.select("lang", F.col("phrase").alias(key), F.col("n").alias(name))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    whole = lambda name: f"cast({name} as decimal(19, 0))"
    scored = (
        cuts.join(side("left", "l"), ["lang", "left"])
        .join(side("right", "r"), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr(f"({whole('1000 * a')} * {whole('n')}) div ({whole('l')} * {whole('r')})"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )

    inside = phrases.where("size > 2").select(
        "lang", "n", parts.alias("parts"), "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    )
    covered = (
        inside.withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
        .groupBy("lang", F.array_join(F.slice("parts", F.col("begin"), F.col("length")), " ").alias("phrase"))
        .agg(F.max("n").alias("longer"))
    )
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * COVERED_PERCENT)
    )
    strongest = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(strongest))
        .where(F.col("rank") <= listed)
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
