"""Feed normalisation on randomly mutated frames against the plain-Python normaliser.

The mutations are made up for the test: fields deleted or replaced by values of
other kinds, numbers as odd strings, cut-off text, keys in the other case.
"""

import json
import random

import pandas as pd
import pytest

from compare import differences
from frames_reference import normalise
from helpers import frames_frame
from spikewatch.operators import normalize

ODD_VALUES = [None, True, False, "abc", "NaN", "Infinity", "", " 12.5 ", "1e5", "-0.0", "0x10", {"x": 1}, [1], 7,
              -3.25, "12", 1e308]


TEXT_FIELDS = {"s", "code", "i"}


def _mutate(rng, payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return payload
    if not isinstance(obj, dict):
        return payload
    target = obj["data"] if isinstance(obj.get("data"), dict) and rng.random() < 0.8 else obj
    if isinstance(target.get("k"), dict) and rng.random() < 0.5:
        target = target["k"]
    keys = list(target)
    if not keys:
        return payload
    key = rng.choice(keys)
    roll = rng.random()
    if roll < 0.3:
        del target[key]
    elif roll < 0.75:
        # Symbol fields keep text values: a non-text symbol has no defined canonical form.
        target[key] = rng.choice(ODD_VALUES) if key not in TEXT_FIELDS else rng.choice(["", "X", "KRWBTC", "A-B-C"])
    elif roll < 0.85:
        target[key.swapcase()] = target.pop(key)
    elif roll < 0.95:
        text = json.dumps(obj)
        return text[: rng.randrange(1, len(text))]
    else:
        obj["data"] = rng.choice([[], "x", None, {}])
    return json.dumps(obj)


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_mutated_frames_match_plain_python(spark, data_root, seed):
    raw = pd.read_parquet(f"{data_root}/sf0.01/raw_frames.parquet")
    rng = random.Random(seed)
    frames = []
    for feed, payload in zip(raw.feed, raw.payload):
        frames.append((feed, _mutate(rng, payload) if rng.random() < 0.7 else payload))
    got = normalize.classify_frames(frames_frame(spark, frames)).toPandas()
    routes, recs = [], []
    for i, (feed, payload) in enumerate(frames):
        r, w, reason, rec = normalise(i, feed, payload)
        routes.append({"frame_id": i, "route": r, "wrapped": w, "reject_reason": reason})
        if rec:
            recs.append(rec)
    want_routes = pd.DataFrame(routes)
    assert differences(got, want_routes, ["frame_id"], ["route", "wrapped", "reject_reason"], limit=10) == []
    accepted = got[got.kind.notna()]
    want = pd.DataFrame(recs)
    cols = [c for c in want.columns if c in accepted.columns]
    assert differences(accepted, want, ["frame_id"], cols, limit=10) == []
