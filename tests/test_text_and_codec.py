from pyspark.sql import functions as F

from skein.functions.codec import as_bytes, as_text, is_valid_text
from skein.functions.text import consumed_line, sent_line, shown, tag_line, upper_text


def test_decode_replaces_each_invalid_sequence(spark):
    # Byte strings made up for the test: invalid UTF-8, a truncated sequence, valid accents.
    rows = [(bytearray(b"a\xffb"),), (bytearray(b"\xe2\x82"),), (bytearray("clé".encode()),), (None,),
            (bytearray(b""),)]
    df = spark.createDataFrame(rows, "v binary")
    got = df.select(as_text("v").alias("t"), is_valid_text("v").alias("ok"),
                    as_bytes(as_text("v")).alias("b")).collect()
    assert [r.t for r in got] == ["a�b", "�", "clé", None, ""]
    assert [r.ok for r in got] == [False, False, True, None, True]
    assert bytes(got[2].b) == "clé".encode()


def test_lines_render_null_and_copy_values(spark):
    df = spark.createDataFrame([("955", 28, None), ("a|b", None, 7), ("", 1, 2)], "v string, p int, t int")
    got = df.select(tag_line("PRESSURE", "v", F.lit(1704067207179)).alias("tag"),
                    tag_line("PRESSURE", F.col("t").cast("string"), F.lit(5)).alias("tag_null"),
                    sent_line("p", "t").alias("sent"), consumed_line("v", "relay").alias("relay"),
                    consumed_line(F.col("t").cast("string"), "printer").alias("printer"),
                    shown("t").alias("shown")).collect()
    assert got[0].tag == "PRESSURE|955|1704067207179"
    assert got[0].tag_null == "PRESSURE|null|5"
    assert got[1].tag == "PRESSURE|a|b|1704067207179"
    assert got[2].tag == "PRESSURE||1704067207179"
    assert got[0].sent == "Sent Pressure: 28 hPa | Sent Temperature: null °C"
    assert got[0].relay == "Consumed message: 955"
    assert got[0].printer == "Consumed: null"


def test_upper_case_is_full_and_locale_free(spark):
    df = spark.createDataFrame([("straße",), ("clé ﬁle",), ("日本 123 ?",), (None,)], "v string")
    got = [r.u for r in df.select(upper_text("v").alias("u")).collect()]
    assert got == ["STRASSE", "CLÉ FILE", "日本 123 ?", None]
    again = df.select(upper_text(upper_text("v")).alias("u")).collect()
    assert [r.u for r in again] == got
