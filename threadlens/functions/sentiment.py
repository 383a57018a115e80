"""Sentiment compound scores as Spark column expressions.

Base tier: the valences of all lexicon terms found among the text's tokens are summed
to ``s`` and normalised to ``s / sqrt(s*s + 15)``, which lies in (-1, 1) and is exactly
0.0 without hits. The constant 15 is the normalisation of the published VADER method
(Hutto & Gilbert, ICWSM 2014).

Rules tier: the same sum, with the method's published heuristics applied per token first:
degree boosters among the three preceding tokens, negation within three tokens, capital
emphasis in mixed-case text, contrast words, and '!'/'?' emphasis.

Both tiers take the lexicon as a Python mapping and inline it as a constant, so each row is
scored inside the JVM without a shuffle, in the same way for a lexicon of any size.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import letter_tokens

# Words that share one small map of a word table.
WORDS_PER_SLOT = 4

# Normalisation constant of the compound score.
ALPHA = 15.0

# Rules-tier constants from the published method.
CAPS_STEP = 0.733  # added by ALL-CAPS emphasis when the text is mixed case
NEGATION_FACTOR = -0.74  # multiplies a term preceded by a negation within three tokens
DISTANCE_DAMPING = (1.0, 0.95, 0.9)  # booster weight at distance 1, 2 and 3
BUT_BEFORE = 0.5  # weight of terms before the first contrast word
BUT_AFTER = 1.5  # weight of terms after it
EXCLAMATION_STEP = 0.292  # per '!', at most four counted
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18  # per '?' when there are two or three
QUESTION_MANY = 0.96  # when there are more than three


def _word_table(pairs: Mapping[str, float]) -> Column:
    """A constant that maps words to numbers: an array of small maps, chosen by checksum.

    Spark searches a map entry by entry. With a few words per map, a lookup takes the same
    time for a lexicon of any size. The constant is one JSON literal, which the optimizer
    folds once.
    """
    slots: list[dict[str, float]] = [{} for _ in range(max(1, len(pairs) // WORDS_PER_SLOT))]
    for word, value in sorted(pairs.items()):
        slots[zlib.crc32(word.encode()) % len(slots)][word] = float(value)
    return F.from_json(F.lit(json.dumps(slots)), "array<map<string,double>>")


def compound(s: Column) -> Column:
    """Normalise a valence sum to (-1, 1); 0.0 for a zero sum.

    ``s`` is referenced three times, so pass a column or a lambda variable, not an
    expensive expression.
    """
    return s / F.sqrt(s * s + F.lit(ALPHA))


def _find(table: Column, word: Column) -> Column:
    """The word's number, or NULL."""
    slot = F.pmod(F.crc32(word.cast("binary")), F.size(table)).cast("int")
    return F.try_element_at(F.get(table, slot), word)


def _lookup(table: Column, word: Column) -> Column:
    return F.coalesce(_find(table, word), F.lit(0.0))


def base_score(text: Column, lexicon: Mapping[str, float]) -> Column:
    """Base-tier compound score; NULL for NULL text, 0.0 for text without hits.

    One pass over the tokens: the valence sum is normalised in ``aggregate``'s finish
    step, so the tokenisation is evaluated once per row.
    """
    table = _word_table(lexicon)
    return F.aggregate(
        letter_tokens(text),
        F.lit(0.0),
        lambda acc, tok: acc + _lookup(table, F.lower(tok)),
        compound,
    )


def _is_caps(tok: Column) -> Column:
    return (F.length(tok) > 1) & (tok == F.upper(tok))


def with_rules_score(
    df: DataFrame,
    text_col: str,
    lexicon: Mapping[str, float],
    modifiers: Mapping[str, Mapping[str, float]],
    out_col: str,
) -> DataFrame:
    """``df`` with the rules-tier compound score of ``text_col`` in ``out_col``, in [-1, 1].

    ``modifiers`` maps the kinds 'booster', 'negation' and 'contrast' to their words, and
    boosters to their signed strength.

    Built in stages so the per-token array is computed once and then read by position:
    1. tokens, with a contracted "not" as a word of its own ("don't" -> "do", "not");
    2. per token: lower-cased word, ALL-CAPS flag, valence; per text: mixed case,
       position of the first contrast word, '!' and '?' counts;
    3. at each lexicon hit the rules are applied; values are summed and normalised.
    """
    table = _word_table(lexicon)
    boosters, negations = (_word_table(modifiers.get(kind, {})) for kind in ("booster", "negation"))
    contrasts = _word_table(modifiers.get("contrast", {}))
    text = F.col(text_col)

    cleaned = F.regexp_replace(text, "(?i)n['’]t(?![A-Za-z])", " not")
    staged = df.withColumn("_toks", letter_tokens(cleaned))

    n_caps = F.size(F.filter(F.col("_toks"), _is_caps))
    staged = (
        staged.withColumn("_words", F.transform(F.col("_toks"), F.lower))
        .withColumn("_caps", F.transform(F.col("_toks"), _is_caps))
        .withColumn("_mixed", (n_caps > 0) & (n_caps < F.size(F.col("_toks"))))
        .withColumn("_bangs", F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))))
        .withColumn("_asks", F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit(""))))
        .drop("_toks")
        .withColumn("_vals", F.transform(F.col("_words"), lambda w: _lookup(table, w)))
        .withColumn("_but", F.array_position(F.transform("_words", lambda w: _find(contrasts, w).isNotNull()), F.lit(True)))
    )
    words, caps_at, vals = F.col("_words"), F.col("_caps"), F.col("_vals")
    mixed, but_at = F.col("_mixed"), F.col("_but")

    def token_value(i: Column) -> Column:
        # Every term is a factor or addend used once, so the expression stays linear in
        # size. Only positions of lexicon hits are visited; boosters and negations are
        # looked up for the (at most three) words before a hit.
        base = F.get(vals, i)
        sign = F.signum(base)
        value = base + F.when(mixed & F.get(caps_at, i), sign * F.lit(CAPS_STEP)).otherwise(F.lit(0.0))
        negated = F.lit(False)
        for dist, damping in enumerate(DISTANCE_DAMPING, start=1):
            prev = F.get(words, i - F.lit(dist))
            step = _lookup(boosters, prev)
            caps = F.when(
                (step != 0.0) & mixed & F.coalesce(F.get(caps_at, i - F.lit(dist)), F.lit(False)),
                F.lit(CAPS_STEP),
            ).otherwise(F.lit(0.0))
            value = value + sign * (step + caps) * F.lit(damping)
            negated = negated | F.coalesce(_find(negations, prev).isNotNull(), F.lit(False))
        negation = F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        position = i + F.lit(1)
        contrast = (
            F.when(but_at == 0, F.lit(1.0))
            .when(position < but_at, F.lit(BUT_BEFORE))
            .when(position > but_at, F.lit(BUT_AFTER))
            .otherwise(F.lit(1.0))
        )
        return value * negation * contrast

    bangs, asks = F.col("_bangs"), F.col("_asks")
    emphasis = F.least(bangs, F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP) + (
        F.when(asks > 3, F.lit(QUESTION_MANY))
        .when(asks > 1, asks * F.lit(QUESTION_STEP))
        .otherwise(F.lit(0.0))
    )

    def finish(s: Column) -> Column:
        emphasised = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound(emphasised)))

    hits = F.filter(F.transform(vals, lambda v, i: F.when(v != 0.0, i)), lambda i: i.isNotNull())
    score = F.aggregate(hits, F.lit(0.0), lambda acc, i: acc + token_value(i), finish)
    return staged.withColumn(out_col, F.when(text.isNotNull(), score)).drop(
        "_words", "_caps", "_vals", "_mixed", "_but", "_bangs", "_asks"
    )
