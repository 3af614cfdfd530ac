from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import money, parse_date, pct, strip_text, title_case


def test_title_case_restarts_after_non_letters(spark):
    df = spark.createDataFrame([("same-day ",), ("men's clothing",), ("UPI",), (None,), ("\tPay on Delivery  ",),
                                ("  ÉCOLE dé",), ("3rd",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Same-Day", "Men'S Clothing", "Upi", None, "Pay On Delivery", "École Dé", "3Rd"]


def test_strip_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("\t  Ana  Lima  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == ["Ana  Lima", None]


def test_parse_date_is_strict(spark):
    texts = ["2023-02-30", "2023-02-28", "31/12/2023", "N/A", "", " 2023-01-01", "2023-1-01", None, "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert [str(d) if d else None for d in got] == [None, "2023-02-28", None, None, None, None, None, None,
                                                    "2024-02-29"]


def test_money_rounds_half_up_per_line(spark):
    # 1 x 0.25 x (1 - 0.50) = 0.125, half-up to 0.13
    df = spark.createDataFrame([(1, Decimal("0.25"), Decimal("0.5000"))], "q int, p decimal(18,2), d decimal(5,4)")
    row = df.select(money(F.col("q") * F.col("p") * (F.lit(1) - F.col("d"))).alias("r")).first()
    assert row.r == Decimal("0.13")


def test_pct_is_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (2, 8)], "a long, b long")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [33.33, None, 25.0]
