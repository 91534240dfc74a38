"""Text of the values behind a fingerprint."""

from millrace.functions.hashing import plain_number


def test_numbers_print_as_their_shortest_decimal(spark):
    want = {9.99: "9.99", 300.0: "300.0", 1e7: "10000000.0", 12345678.9: "12345678.9", -2.5e8: "-250000000.0",
            float("inf"): "Infinity", None: None}
    df = spark.createDataFrame([(v,) for v in want], "price DOUBLE")
    assert {r.price: r.text for r in df.select("price", plain_number("price").alias("text")).collect()} == want
