"""Text that is not exactly one JSON value is rejected, in records and in frames."""

import json

import pytest

from helpers import candle_value, frames_frame, log_frame, tick_value
from spikewatch.operators.decode import decode_candles, decode_ticks
from spikewatch.operators.normalize import classify_frames

TICK = tick_value(0, 1.5)
# Made-up corruptions of one valid value.
BROKEN = ["{v} xyz", "{v}{v}", "{v}}}", "{v},{v}", '{v},"x":1', "{v}]", '{v}],"x":[{v}', '{v}],"r":[{v}', "{v}],[{v}", ",{v}", "[{v}]", "{v},"]


def broken(value):
    return [b.replace("{v}", value).replace("}}}", "}}") for b in BROKEN] + [value.replace('"', "'"), value[:-1]]


def test_records_with_other_text_give_no_row(spark):
    for value, decode in ((TICK, decode_ticks), (candle_value(0, 1.0, 2.0), decode_candles)):
        rows = decode(log_frame(spark, [value, *broken(value), f"  {value}\n"])).collect()
        assert sorted(r.seq for r in rows) == [0, len(broken(value)) + 1]


def frame(**fields):
    return json.dumps({"e": "24hrTicker", "E": 1704067201120, "s": "BTCUSDT", "P": "1.5", "c": "10", "v": "3"} | fields)


def test_frames_with_other_text_are_bad_json(spark):
    texts = [t for t in broken(frame()) if not t.startswith("[")]
    got = classify_frames(frames_frame(spark, [("binance", t) for t in texts])).collect()
    assert {r.payload: r.reject_reason for r in got} == dict.fromkeys(texts, "bad_json")


@pytest.mark.parametrize("text", ["1.5f", "1.5d", "0x1p3", "", " ", "1e", ".", "Infinity", "NaN"])
def test_numbers_in_strings_are_decimal(spark, text):
    got = classify_frames(frames_frame(spark, [("binance", frame(c=text)), ("binance", frame(c="+1.e2")), ("binance", frame(c=".5"))]))
    assert [r.outcome for r in got.orderBy("frame_id").collect()] == ["bad_number", "tick", "tick"]


def test_the_last_of_repeated_names_counts(spark):
    twice = frame()[:-1] + ', "c": "11", "p": 1, "e": "24hrTicker"}'
    got = classify_frames(frames_frame(spark, [("binance", twice), ("binance", json.dumps({"stream": "x"})[:-1] + f', "data": 1, "data": {twice}}}')]))
    assert [(r.outcome, r.price) for r in got.collect()] == [("tick", 11.0)] * 2
    value = TICK[:-1] + ', "price": 7.5, "PRICE": 1}'
    assert decode_ticks(log_frame(spark, [value])).first().price == 7.5
