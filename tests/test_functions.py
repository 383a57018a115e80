"""Column expressions on hand-written rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from threadlens.functions import keys, numbers, sentiment, text, times


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_whole_numbers_truncate_toward_zero(spark):
    values = ["12", "12.0", "12.7", "-12.7", "1e3", " 7 ", "\t8\n", "+5", ".5", "abc", "n/a", "-", "", None, "1e30", "12,5"]
    got = one_col(spark, values, numbers.whole_number_text)
    assert got == [12, 12, 12, -12, 1000, 7, 8, 5, 0, None, None, None, None, None, None, None]


def test_decimal_text(spark):
    got = one_col(spark, ["1740293009.0", " 3 ", "x", None, "Infinity", "NaN"], numbers.decimal_text)
    assert got == [1740293009.0, 3.0, None, None, None, None]


def test_whole_numbers_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert one_col(spark, ["12.7", "abc", "1e30"], numbers.whole_number_text) == [12, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_epoch_seconds_to_iso_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = one_col(spark, [1740293009.0, 1740293009.8209, 0.0, -1.5, None, 1e20], times.epoch_seconds_to_iso, "v double")
            assert got == [
                "2025-02-23T06:43:29.000Z",
                "2025-02-23T06:43:29.820Z",
                "1970-01-01T00:00:00.000Z",
                "1969-12-31T23:59:58.500Z",
                None,
                None,
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_utc_datetime_forms(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        values = [
            "2025-01-06T01:00:00.123Z",
            "2025-01-06 01:00:00",
            "2025-03-09 02:30:00",  # a wall time that does not exist in New York
            "2025-01-06T01:00:00Z",
            "2025-13-06 01:00:00",
            "2025-01-06",
            "junk",
            None,
        ]
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(times.iso_utc(times.parse_utc_datetime(F.col("t")))).collect()]
        assert got == [
            "2025-01-06T01:00:00.123Z",
            "2025-01-06T01:00:00.000Z",
            "2025-03-09T02:30:00.000Z",
            "2025-01-06T01:00:00.000Z",
            None,
            None,
            None,
            None,
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_day_number(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 6, 23, 59, 59),)], "t timestamp")
    assert df.select(times.utc_day_number(F.col("t"))).first()[0] == 20094


def test_compose_text(spark):
    df = spark.createDataFrame([("t", None), ("t", "b"), ("t", "")], "title string, body string")
    got = [r[0] for r in df.select(text.compose_text(F.col("title"), F.col("body"))).collect()]
    assert got == ["t", "t\nb", "t"]


def test_letter_tokens_split_on_everything_but_ascii_letters(spark):
    got = one_col(spark, ["Héllo wörld GOOD-bad_x1y don't", "", None], text.letter_tokens)
    assert got == [["H", "llo", "w", "rld", "GOOD", "bad", "x", "y", "don", "t"], [], None]


def test_answer_keys_round_trip(spark):
    df = spark.createDataFrame([("ot27eo", "123"), ("q", "")], "q string, a string")
    k = df.select(keys.answer_key(F.col("q"), F.col("a")).alias("k"))
    got = k.select("k", keys.key_question_id(F.col("k")), keys.key_answer_id(F.col("k"))).collect()
    assert [tuple(r) for r in got] == [("ot27eo:123", "ot27eo", "123"), ("q:", "q", "")]
    odd = spark.createDataFrame([("a:b:c",), ("plain",)], "k string")
    got = odd.select(keys.key_question_id(F.col("k")), keys.key_answer_id(F.col("k"))).collect()
    assert [tuple(r) for r in got] == [("a", "b"), (None, None)]


# A few terms, with the valences they have in the given lexicon table.
LEXICON = {"good": 0.6, "bad": -2.8, "love": 2.4, "hate": -3.0, "no": -1.4}


def base(spark, values):
    return one_col(spark, values, lambda c: sentiment.base_score(c, LEXICON))


def test_base_score_sum_and_normalisation(spark):
    s = 0.6 + 0.6 - 2.8
    got = base(spark, ["GOOD good bad", "nothing here", "", None, "goodness", "good1bad"])
    assert abs(got[0] - s / (s * s + 15) ** 0.5) < 1e-12
    assert got[1:4] == [0.0, 0.0, None]
    assert got[4] == 0.0  # 'goodness' is one token, not 'good'
    assert abs(got[5] - (0.6 - 2.8) / ((0.6 - 2.8) ** 2 + 15) ** 0.5) < 1e-12


def test_base_score_laws(spark):
    a, b = base(spark, ["love it, no?", "LOVE   it;;; NO"])
    assert abs(a - b) < 1e-15


MODIFIERS = {"booster": {"really": 0.22}, "negation": {"not": 0.0}, "contrast": {"but": 0.0}}


def rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in sentiment.with_rules_score(df, "t", LEXICON, MODIFIERS, "s").select("s").collect()]


def test_rules_tier_effects(spark):
    plain, boosted, negated, capped, exclaimed, contrast = rules(
        spark,
        [
            "i love it",
            "i really love it",
            "i don't love it",
            "i LOVE it so",
            "i love it!!!",
            "good but bad",
        ],
    )
    assert boosted > plain > 0
    assert negated < 0
    assert capped > plain
    assert exclaimed > plain
    # after 'but' the negative word weighs 1.5x, before it the positive one 0.5x
    s = 0.6 * 0.5 - 2.8 * 1.5
    assert abs(contrast - s / (s * s + 15) ** 0.5) < 1e-12


def test_rules_tier_bounds_and_nulls(spark):
    got = rules(spark, ["HATE HATE HATE bad bad bad!!!!", "", None, "no"])
    assert -1.0 <= got[0] <= 1.0
    assert got[1] == 0.0 and got[2] is None
    assert got[3] < 0


def test_pandas_udf_equals_column_expression(spark):
    from threadlens.functions.sentiment_udf import sentiment_udf

    values = ["GOOD good bad", "nothing", "", None, "Héllo love-hate no!", "good1bad"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    udf = sentiment_udf(LEXICON)
    got = df.select(sentiment.base_score(F.col("t"), LEXICON).alias("a"), udf("t").alias("b")).collect()
    for a, b in got:
        assert (a is None and b is None) or abs(a - b) < 1e-12
    spark.udf.register("sentiment_score", udf)
    assert spark.sql("SELECT sentiment_score('good') AS s").first()[0] > 0


def test_votes_are_read_exactly(spark):
    from decimal import Decimal

    texts = [
        "9007199254740993", "0.99999999999999999999", "-12.7", "1e3", " 7 ", "9223372036854775807",
        "-9223372036854775808", "9223372036854775808", "1.5e-3", "15e-1", "1e19", "1e18", "0.00000000000000000001e21",
        "-0.5", ".5", "5.", "00012", "1234567.89e2", "-0.1e1", "922337203685477580.7e1", "abc", "-", "", "1e", ".",
    ]
    extreme = {"0e999999999999": 0, "1e-99999999999": 0, "1e99999999999": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, *extreme, None]], "t string")
    got = {r["t"]: r["v"] for r in rows.select("t", numbers.whole_number_text(F.col("t")).alias("v")).collect()}

    def expected(text):
        try:
            value = int(Decimal(text.strip()))
        except ArithmeticError:
            return None
        return value if -(2**63) <= value < 2**63 else None

    assert got == {t: expected(t) for t in texts} | extreme | {None: None}
