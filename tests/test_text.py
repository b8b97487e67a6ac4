from pyspark.sql import functions as F

from crawlsift.functions.text import base_name, is_blank, tokenize, trim_low, url_host, word_count


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokenize_rule(spark):
    cases = {
        "A  b\tC\n": ["a", "", "b", "c"],
        " a": ["", "a"],
        "": [""],
        "  \t\r\n": [],
        None: [],
        "x\u000by": ["x", "y"],
        "nb sp ok": ["nb sp", "ok"],
        "Hello, World!": ["hello,", "world!"],
        "ideo　space": ["ideo　space"],
    }
    for text, want in cases.items():
        assert _one(spark, tokenize, text) == want, text


def test_word_count_and_blank(spark):
    assert _one(spark, lambda c: word_count(tokenize(c)), "a  b c\n") == 3
    assert _one(spark, lambda c: word_count(tokenize(c)), None) == 0
    assert _one(spark, is_blank, " \t\r\n") is True
    assert _one(spark, is_blank, " ") is False
    assert _one(spark, is_blank, None) is True


def test_trim_host_and_base_name(spark):
    assert _one(spark, trim_low, " \tname.gz\r ") == "name.gz"
    assert _one(spark, url_host, "HTTPS://Www.Example.ORG/a?b#c") == "www.example.org"
    assert _one(spark, url_host, "https://host.test?x=1") == "host.test"
    assert _one(spark, url_host, "no-scheme/path") is None
    assert _one(spark, base_name, "a/b/c.wet.gz") == "c.wet.gz"


def test_long_runs_of_spaces_take_linear_time(spark):
    import time

    spark.range(1).select(tokenize(F.lit("a b"))).collect()
    text = F.concat(F.lit("a"), F.repeat(F.lit(" "), F.lit(1_000_000)), F.lit("b"))
    began = time.time()
    row = spark.range(1).select(F.length(F.array_join(tokenize(text), "")).alias("n"), F.length(trim_low(text)).alias("m")).first()
    assert (row["n"], row["m"]) == (2, 1_000_002) and time.time() - began < 10
