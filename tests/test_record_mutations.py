"""Decoding of randomly mutated topic records against a plain-Python decoder.

The mutations are made up for the test: fields deleted, given values of other
JSON kinds, huge or non-finite numbers, or the record cut off.
"""

import json
import math
import random

import pandas as pd
import pytest

from compare import differences
from spikewatch.operators import decode
from spikewatch.schemas import CANDLE_FIELDS, TICK_FIELDS, TOPIC_RECORD

ODD = [None, True, "abc", "12.5", 7, -3.5, 10**30, 2**63, 1e308, {"x": 1}, [1, 2], "", float("nan")]


def _mutate(rng, text):
    obj = json.loads(text)
    for _ in range(rng.randint(1, 3)):
        key = rng.choice(list(obj))
        roll = rng.random()
        if roll < 0.25:
            obj.pop(key, None)
        elif roll < 0.9:
            obj[key] = rng.choice(ODD)
        else:
            return json.dumps(obj)[: rng.randrange(1, 40)]
        if not obj:
            break
    return json.dumps(obj)


def _python_decode(text, fields):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, dtype in fields:
        v = obj.get(name)
        kind = dtype.simpleString()
        if kind == "string":
            out[name] = v if isinstance(v, str) else None
        elif kind == "double":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            try:
                f = float(v) if ok else None
            except OverflowError:
                f = None
            out[name] = f if f is not None and math.isfinite(f) else None
        else:
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
            out[name] = v if ok else None
    return out


@pytest.mark.parametrize("log,fields", [("ticker_log", TICK_FIELDS), ("candle_log", CANDLE_FIELDS)])
def test_mutated_records_match_plain_python(spark, sf001, log, fields):
    raw = pd.read_parquet(f"{sf001}/{log}.parquet").head(1500)
    rng = random.Random(21)
    rows, want = [], []
    for off, value in zip(raw.offset, raw.value):
        text = value.decode("utf-8")
        try:
            json.loads(text)
            text = _mutate(rng, text) if rng.random() < 0.6 else text
        except ValueError:
            pass
        rows.append((int(off), 0, None, text.encode("utf-8"), None))
        d = _python_decode(text, fields)
        if d is not None:
            if log == "candle_log":
                m = d["market"]
                d["asset"] = m.split("-", 1)[1] if isinstance(m, str) and "-" in m else d["asset"]
            d["seq"] = int(off)
            want.append(d)
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = (decode.decode_ticks(df) if log == "ticker_log" else decode.decode_candles(df)).toPandas()
    want = pd.DataFrame(want)
    assert len(got) == len(want)
    assert differences(got, want, ["seq"], [n for n, _ in fields], limit=10) == []
