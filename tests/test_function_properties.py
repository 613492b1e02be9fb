"""Property checks of the money and text parsers against plain Python.

Each example is a batch of generated values evaluated in one Spark job and
compared value by value with Python's ``decimal`` arithmetic or with the
text the value was formatted from.
"""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import parse_accounting_number, parse_amount, round_div

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
WHOLE = st.integers(min_value=-(10**15), max_value=10**15)


def _half_away(num: int, den: int, digits: int) -> Decimal:
    q = Decimal(num) * (Decimal(10) ** digits) / Decimal(den)
    return q.quantize(Decimal(1), rounding=ROUND_HALF_UP)  # ROUND_HALF_UP rounds ties away from zero


@SETTINGS
@given(pairs=st.lists(st.tuples(WHOLE, WHOLE.filter(lambda d: d != 0)), min_size=1, max_size=40),
       digits=st.integers(min_value=0, max_value=2))
def test_round_div_rounds_half_away_from_zero_exactly(spark, pairs, digits):
    # Ties such as 5/2 and -5/2 must round away from zero, which binary floating point would miss.
    pairs = pairs + [(5, 2), (-5, 2), (25, -10), (1500, 1000), (-2500, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(round_div(F.col("n"), F.col("d"), digits).alias("q")).collect()]
    for (n, d), q in zip(pairs, got):
        expected = _half_away(n, d, digits)
        if digits == 0:
            assert q == int(expected), (n, d, q, expected)
        else:
            assert abs(q - float(expected) / 10**digits) <= 1e-9 * max(1.0, abs(q)), (n, d, q, expected)


def _accounting_text(v: int, commas: bool, brackets: bool) -> str:
    body = f"{abs(v):,}" if commas else str(abs(v))
    if v < 0:
        return f"({body})" if brackets else f"-{body}"
    return body


@SETTINGS
@given(values=st.lists(st.tuples(WHOLE, st.booleans(), st.booleans()), min_size=1, max_size=40))
def test_accounting_numbers_read_back_what_was_written(spark, values):
    texts = [(_accounting_text(v, c, b), v) for v, c, b in values]
    texts += [("", None), ("-", None), ("abc", None), (" 1,234 ", 1234), ("(0)", 0)]
    df = spark.createDataFrame(texts, "t string, v long")
    out = df.select("v", parse_accounting_number(F.col("t")).alias("p"), parse_amount(F.col("t")).alias("a")).collect()
    for r in out:
        if r.v is None:
            assert r.p is None and r.a is None, r
        else:
            assert r.p == float(r.v) or abs(r.p - r.v) <= 1e-9 * abs(r.v), r
            assert r.a == r.v, r
