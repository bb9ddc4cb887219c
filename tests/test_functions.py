import datetime as dt

from pyspark.sql import functions as F

from spikewatch.functions import binance_asset, binance_quote, iso_utc, iso_utc_minute, pct_round, upbit_asset


def test_iso_utc_matches_python_isoformat(spark):
    cases = [0, 1704067201120, 1704067261000, 1772409600159, 1704067199999, -1, 253402300799999]
    df = spark.createDataFrame([(c,) for c in cases], "ms long")
    got = {r.ms: (r.t, r.m) for r in df.select("ms", iso_utc("ms").alias("t"),
                                                 iso_utc_minute("ms").alias("m")).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for ms in cases:
        t = epoch + dt.timedelta(milliseconds=ms)
        want = t.isoformat()
        minute = (epoch + dt.timedelta(milliseconds=ms - ms % 60000)).isoformat()
        assert got[ms] == (want, minute), ms


def test_iso_utc_out_of_range_is_null(spark):
    row = spark.range(1).select(F.lit(2**62).alias("ms")).select(iso_utc("ms").alias("t")).first()
    assert row.t is None


def test_binance_symbols(spark):
    df = spark.createDataFrame([("BTCUSDT",), ("ETHUSDC",), ("ETHBTC",), ("btcusdt",), ("USDT",), (None,)], "s string")
    got = [(r.q, r.a) for r in df.select(binance_quote("s").alias("q"), binance_asset("s").alias("a")).collect()]
    assert got == [("USDT", "BTC"), ("USDC", "ETH"), ("UNKNOWN", "ETHBTC"), ("UNKNOWN", "btcusdt"), ("USDT", ""),
                   (None, None)]


def test_upbit_asset(spark):
    df = spark.createDataFrame([("KRW-BTC",), ("BTC",), ("BTC-ETH-X",)], "c string")
    assert [r.a for r in df.select(upbit_asset("c").alias("a")).collect()] == ["BTC", None, "ETH"]


def test_pct_round_halves_away_from_zero_on_shortest_spelling(spark):
    df = spark.createDataFrame([(0.005005,), (-0.005005,), (0.0,), (None,)], "r double")
    got = [r.p for r in df.select(pct_round(F.col("r")).alias("p")).collect()]
    assert got == [0.501, -0.501, 0.0, None]


def test_iso_utc_extreme_longs_are_null(spark):
    df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "ms long")
    rows = df.select(iso_utc("ms").alias("t"), iso_utc_minute("ms").alias("m")).collect()
    assert [(r.t, r.m) for r in rows] == [(None, None), (None, None)]


def test_table_folder_names_are_path_safe(spark):
    from spikewatch.session import table_folder
    a = table_folder(spark, "archive", "s3a://bucket/market data/2026")
    b = table_folder(spark, "archive", "s3a://bucket/market_data/2026")
    leaf = a.rsplit("/", 1)[1]
    assert ":" not in leaf and " " not in leaf and a != b
    assert table_folder(spark, "archive", "/data/x") == table_folder(spark, "archive", "/data/x")
