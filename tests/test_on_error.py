"""Parsers either drop what they cannot read or fail the job, as asked."""

import pytest
from pyspark.errors import PySparkException

from tallyflow.operators import counters as C
from tallyflow.operators import frequency as freq
from tallyflow.operators import messages as M
from tallyflow.operators import words as W


def test_fail_modes(spark):
    numbers = spark.createDataFrame([(1, "1,2"), (2, "1.5")], "line_no bigint, value string")
    assert len(freq.parse_int_scale(numbers).collect()) == 2
    with pytest.raises(PySparkException):
        freq.parse_int_scale(numbers, on_error="fail").collect()

    lines = spark.createDataFrame([(1, "2020-01-01 00:00:00,a"), (2, "oops")], "seq bigint, value string")
    assert len(W.timed_words(lines).collect()) == 1
    with pytest.raises(PySparkException):
        W.timed_words(lines, on_error="fail").collect()

    strings = spark.createDataFrame([(1, "A:1"), (2, "A:x")], "counter_id bigint, counters string")
    assert len(C.counter_entries(strings).collect()) == 1
    with pytest.raises(PySparkException):
        C.counter_entries(strings, on_error="fail").collect()

    # Made-up record values for the test.
    records = spark.createDataFrame([(0, 1, bytearray(b'{"number":1}')), (0, 2, bytearray(b"{"))],
                                    "partition int, offset bigint, value binary")
    assert len(M.json_decode_messages(records).collect()) == 1
    with pytest.raises(PySparkException):
        M.json_decode_messages(records, on_error="fail").collect()


def test_unknown_mode(spark):
    numbers = spark.createDataFrame([(1, "1")], "line_no bigint, value string")
    with pytest.raises(ValueError):
        freq.valid_lines(numbers, on_error="skip")
