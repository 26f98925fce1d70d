"""Properties over generated inputs: hex quantities decode to their exact values, and the letter
case of an address changes neither its decoding nor its label."""

from decimal import Context, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.addresses import address_key, topic_address
from ledgerlens.functions.hexcodec import hex_to_long, hex_to_uint, scale_down
from ledgerlens.operators.labels import EntityRegistry

MAX_EXACT = 10**38 - 1
WIDE = Context(prec=80)  # exact for every value here; the default context keeps only 28 digits
SETTINGS = settings(max_examples=12, deadline=None)


def recase(text: str, flips: list[bool]) -> str:
    """``text`` with the letters at the flagged positions upper-cased."""
    return "".join(c.upper() if f else c for c, f in zip(text, flips + [False] * len(text)))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2**130), st.integers(0, 3), st.booleans()), min_size=1, max_size=40),
       st.sampled_from([0, 6, 9, 18]))
@example(values=[(10**28 + 1, 0, False), (MAX_EXACT, 2, True), (MAX_EXACT + 1, 0, False)], decimals=18)
def test_hex_quantities_decode_to_their_values(spark, values, decimals):
    # Each value is written as a JSON-RPC quantity, with optional leading zeros and an upper-case
    # prefix or digits; values above 10^38 - 1 must decode to NULL, never to a wrong number.
    rows = []
    for v, zeros, upper in values:
        text = "0x" + "0" * zeros + format(v, "x")
        rows.append((text.upper() if upper else text, str(v)))
    df = spark.createDataFrame(rows, "q string, v string")
    got = df.select(hex_to_uint(F.col("q")).alias("raw"),
                    scale_down(hex_to_uint(F.col("q")), decimals).alias("scaled"),
                    hex_to_long(F.col("q")).alias("long")).collect()
    for (v, _, _), r in zip(values, got):
        if v > MAX_EXACT:
            assert r.raw is None
            continue
        assert r.raw == Decimal(v)
        assert r.scaled == Decimal(v).scaleb(-decimals, context=WIDE)
        assert r.long == (v if v < 16**15 else None)


@SETTINGS
@given(st.lists(st.tuples(st.binary(min_size=20, max_size=20), st.lists(st.booleans(), min_size=40, max_size=40)),
                min_size=1, max_size=30))
def test_address_case_changes_nothing(spark, addresses):
    # Addresses are made up; each is looked up once in lower case and once with random letters
    # upper-cased and padded with white space, against a registry that spells it in upper case.
    lower = ["0x" + a.hex() for a, _ in addresses]
    mixed = ["  0x" + recase(a.hex(), flips) + "\t" for a, flips in addresses]
    registry = EntityRegistry(spark.createDataFrame(
        [(a.upper().replace("0X", "0x"), f"entity {i}", "exchange") for i, a in enumerate(lower)],
        "address string, label string, category string"))
    df = spark.createDataFrame(list(zip(lower, mixed)), "lower string, mixed string")
    keyed = df.select(address_key(F.col("mixed")).alias("k"), "lower")
    assert all(r.k == r.lower for r in keyed.collect())
    by_lower = {r.lower: r.label for r in registry.with_label(df, "lower", "label").collect()}
    by_mixed = {r.lower: r.label for r in registry.with_label(df, "mixed", "label").collect()}
    assert by_lower == by_mixed
    assert all(label.startswith("entity ") for label in by_lower.values())


@SETTINGS
@given(st.lists(st.tuples(st.binary(min_size=20, max_size=20), st.binary(min_size=12, max_size=12)),
                min_size=1, max_size=30))
def test_topic_address_takes_the_last_forty_digits(spark, items):
    # Made-up topics: an address left-padded with arbitrary bytes, upper-cased in half the cases.
    rows = []
    for i, (addr, pad) in enumerate(items):
        topic = "0x" + (pad + addr).hex()
        rows.append((topic.upper().replace("0X", "0x") if i % 2 else topic, "0x" + addr.hex()))
    df = spark.createDataFrame(rows, T.StructType([T.StructField("t", T.StringType()), T.StructField("a", T.StringType())]))
    assert all(r.got == r.a for r in df.select(topic_address(F.col("t")).alias("got"), "a").collect())
