"""What counts as a valid payload, and how numbers are written; all values are made up for the test."""

import pytest
from pyspark.sql import functions as F
from citystream.operators.logs import decode_clicks, decode_messages, valid_messages
from citystream.streaming.species import plain_decimal

MESSAGE = '{"number":"9000000001","date":"2025-01-02 03:04:05"}'
NUMBER = '"9000000001"'
INVALID = [
    MESSAGE.replace(NUMBER, "9000000001"),
    MESSAGE.replace(NUMBER, "true"),
    MESSAGE.replace(NUMBER, "null"),
    MESSAGE.replace(NUMBER, '{"a":1}'),
    MESSAGE.replace('"', "'"),
    MESSAGE + " trailing",
    f"{MESSAGE},{MESSAGE}",
    f'{MESSAGE},"end"',
    f"[{MESSAGE}]",
    MESSAGE[:-1],
    "",
    None,
]


def log(spark, values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")


def test_only_one_json_object_with_string_fields_is_a_message(spark):
    values = log(spark, [MESSAGE, f" {MESSAGE}\n", MESSAGE[:-1] + ',"more":1}', *INVALID])
    assert [r.valid for r in decode_messages(values).orderBy("offset").collect()] == [True] * 3 + [False] * len(INVALID)
    assert {r.offset for r in valid_messages(values).collect()} == {0, 1, 2}


def test_a_click_page_must_be_a_string(spark):
    click = '{"timestamp":"04-03-2025 08:00:00:885","page":%s}'
    assert [r.valid for r in decode_clicks(log(spark, [click % '"/home"', click % "7"])).orderBy("offset").collect()] == [True, False]


@pytest.mark.parametrize(
    "number, text",
    [(1e-20, "0.00000000000000000001"), (3.5e20, "350000000000000000000.0"), (-1.25e-7, "-0.000000125"), (123456789.125, "123456789.125"), (0.0, "0.0"),
     (1.25e22, "12500000000000000000000.0"), (2e23, "2" + "0" * 23 + ".0"), (8.033456513665129e18, "8033456513665129000.0"), (0.1 + 0.2, "0.30000000000000004")],
)
def test_numbers_are_written_in_full(spark, number, text):
    assert spark.range(1).select(plain_decimal(F.lit(number))).first()[0] == text
