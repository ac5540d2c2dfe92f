"""Generators for small input tables with many edge cases.

All symbols, prices and payloads are synthetic, and the malformed values are intentional.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at
from tickloom.schemas import FEED_FIELDS, INDICATOR_FIELDS, QUOTE_FIELDS
from tickloom.sources.inputs import TABLE_SCHEMAS

# Maps each symbol to (tick count, base price, price step).
_MARKETS = {
    "BTCUSDT": (900, 40_000.0, 0.5),
    "ETHUSDT": (330, 2_000.0, 0.03),
    "TINYUSDT": (160, 0.000_2, 1e-8),
    "AAA": (130, 10.0, 0.01),
    "ÄÖ₮": (130, 10.0, 0.01),
    "𝔅TC": (130, 3.0, 0.01),
    "FLAT": (70, 0.1, 0.0),
    "ZERO": (30, 0.0, 0.0),
    "BELOW": (30, -5.0, 0.25),
    "btcusdt": (13, 7.0, 1.0),
    'QUO"TE\\': (3, 7.0, 1.0),
    "BTCUSDT ": (2, 7.0, 1.0),
    "": (1, 7.0, 1.0),
}
_TICK_GAPS_SECONDS = [0, 0.25, 1, 2, 3, 5, 7, 11, 13, 17] * 12 + [
    60,
    60.000001,
    600,
    3600,
]
_BAD_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0]
_BAD_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "-Infinity",
    "1,204.50",
    "1.5d",
    "0x10",
    "1e999",
    None,
    [1],
    True,
]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-10T00:00:00",
    "2024-3-10 00:00:00",
]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "null",
    "7",
    "[]",
    "<html>\n<p>down</p>",
    "{'symbol': 'AAA'}",
]


def make_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all input tables."""
    rng = random.Random(7)
    archive = _make_ticks(rng, start=0)
    last_ts_by_symbol = {tick["symbol"]: tick["ts"] for tick in archive}
    live = _make_ticks(rng, start=84_000, share=0.5)
    overlapping = [{**tick, "close": 1.25} for tick in archive[::97]]
    overlapping += [
        {**live[0], "symbol": symbol, "ts": ts}
        for symbol, ts in last_ts_by_symbol.items()
    ]
    records = [record for tick in archive[:420] for record in _make_records(rng, tick)]
    listed_symbols = [name for name in (*_MARKETS, "NEVERSEEN") if name != "ETHUSDT"]
    return {
        "ticks": _make_archive(rng, archive),
        "tick_messages": _make_messages(rng, overlapping + live),
        "ticker_responses": [
            _make_response(rng, n, tick) for n, tick in enumerate(archive[:700])
        ],
        "result_posts": _make_posts(rng, records),
        "store_snapshots": [_make_snapshot(rng, index, records) for index in range(24)],
        "market_symbols": [
            {"symbol": name, "display_name": name[1:] or None}
            for name in listed_symbols
        ],
        "price_models": _make_models(rng),
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write each table as Parquet in random row order and return the directory path."""
    for name, rows in tables.items():
        shuffled = random.Random(1).sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(shuffled, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_model(rng: random.Random, symbol: str, units: int) -> dict:
    """Generate a valid model with random weights."""
    sizes = {"kernel": 4, "recurrent_kernel": 4 * units, "bias": 4, "dense_kernel": 1}
    weights = {
        name: [rng.gauss(0, 1) for _ in range(n * units)] for name, n in sizes.items()
    }
    return {"symbol": symbol, "units": units, **weights, "dense_bias": rng.random()}


def _make_ticks(rng: random.Random, start: float, share: float = 1) -> list[dict]:
    """Generate valid ticks in arrival order, with correlated prices and a few late arrivals."""
    ticks = []
    for symbol, (count, base_price, step) in _MARKETS.items():
        seconds = start
        for index in range(math.ceil(count * share)):
            repeat_ts = symbol == "BTCUSDT" and 200 <= index < 380
            seconds += (
                0
                if repeat_ts
                else rng.choice(
                    _TICK_GAPS_SECONDS if index > 120 else _TICK_GAPS_SECONDS[:-2]
                )
            )
            close = base_price + step * round(
                9 * math.sin(seconds // 60 * 2) + rng.gauss(0, 3)
            )
            close *= 50 if rng.random() < 0.003 else 1
            delay = rng.choice([0.5] * 60 + [-2, 45, 600, 600.001, 9000])
            ticks.append(
                {
                    "symbol": symbol,
                    "ts": at(seconds),
                    "arrival": at(seconds + delay),
                    "price": close + step * (rng.random() < 0.1),
                    "open": base_price,
                    "high": base_price + 20 * step,
                    "low": rng.choice([base_price - 20 * step, close]),
                    "close": close,
                    "volume": 1e11 + rng.randrange(1000) / 2,
                }
            )
    return sorted(ticks, key=lambda tick: tick["arrival"])


def _make_archive(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = []
    for index, tick in enumerate(ticks):
        row = {**tick, "seq": 2**40 + 17 * index}
        if rng.random() < 0.08:
            row[rng.choice(QUOTE_FIELDS)] = rng.choice(_BAD_DOUBLES)
        if rng.random() < 0.01:
            row[rng.choice(["symbol", "ts"])] = None
        rows += [row] * rng.choice([1] * 20 + [2, 5])
    hot_key_row = next(row for row in rows[500:] if row["symbol"] == "BTCUSDT")
    return rows + [hot_key_row] * 700


def _serialize_with_faults(rng: random.Random, document: dict) -> str | None:
    """Serialize a document as JSON, occasionally altering a field or returning an invalid payload."""
    document, random_value = dict(document), rng.random()
    numeric_field = rng.choice(
        [name for name in document if name not in ("symbol", "timestamp")]
    )
    if random_value < 0.06:
        document[numeric_field] = rng.choice(_BAD_NUMBERS)
    elif random_value < 0.09:
        document[numeric_field] = f" {float(document[numeric_field]):.12E} "
    elif random_value < 0.12:
        name = rng.choice(list(document))
        document[name.upper()] = document.pop(name)
    elif random_value < 0.14:
        document["meta"] = {"symbol": "NESTED", "close": ["}", {"timestamp": 1}]}
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    if random_value > 0.95:
        return rng.choice(
            [*_INVALID_PAYLOADS, "{}", text[:-9], text + "}", text + text, f"[{text}]"]
        )
    return text


def _make_messages(rng: random.Random, ticks: list[dict]) -> list[dict]:
    messages = []
    for tick in ticks:
        seconds = tick["ts"].timestamp()
        timestamp = rng.choice(
            [seconds] * 120 + [str(seconds), seconds * 1000, -1, None]
        )
        quote = {
            name: rng.choice([repr, repr, float])(tick[name]) for name in QUOTE_FIELDS
        }
        text = _serialize_with_faults(
            rng, {"symbol": tick["symbol"], **quote, "timestamp": timestamp}
        )
        messages.append((None if text is None else text.encode(), tick["arrival"]))
        if rng.random() < 0.05:
            value, _ = rng.choice(
                [messages[-1], rng.choice(messages), (b'{"symbol": "\xff"}', None)]
            )
            messages.append((value, tick["arrival"]))
    metadata = {
        "msg_key": b"crypto",
        "topic": "market_ticks",
        "msg_partition": 0,
        "msg_time_type": 1,
    }
    return [
        {"msg_offset": 3 * index, "msg_value": value, "msg_time": timestamp, **metadata}
        for index, (value, timestamp) in enumerate(messages)
    ]


def _make_response(rng: random.Random, index: int, tick: dict) -> dict:
    quote = {source: str(tick[name]) for name, source in FEED_FIELDS.items()}
    is_failure = 300 <= index < 420 or rng.random() < 0.05
    return {
        "request_id": 5 * index,
        "symbol": tick["symbol"].strip(),
        "status": rng.choice([None, 429, 503]) if is_failure else 200,
        "body": _serialize_with_faults(rng, quote),
        "fetched_at": tick["ts"],
    }


def _make_records(rng: random.Random, tick: dict) -> list[tuple[dict, object]]:
    """Generate indicator and prediction records for a tick as ``(record, posted_at)`` pairs."""
    formatted_ts = tick["ts"].strftime("%Y-%m-%d %H:%M:%S")
    quote = {name: tick[name] for name in ("symbol", *QUOTE_FIELDS)}
    quote["timestamp"] = rng.choice([formatted_ts] * 150 + _BAD_TIMES)
    metrics = {
        name: tick["close"] + rng.gauss(0, 1) for name in (*INDICATOR_FIELDS, "guess")
    }
    prediction = {
        **quote,
        "price": str(tick["price"]),
        "predicted_price": metrics.pop("guess"),
    }
    metrics["rsi"] = rng.choice([29.9999994, 29.9999996, 70, 70.0000006, 50])
    indicator = {**quote, **metrics}
    return [
        (
            record,
            tick["arrival"]
            + timedelta(seconds=rng.choice([0, 0, 1, 30, 60, 61, 90_000])),
        )
        for record in (indicator, prediction)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]


def _make_posts(rng: random.Random, records: list[tuple[dict, object]]) -> list[dict]:
    return [
        {
            "post_id": 7 * index,
            "posted_at": posted_at,
            "body": _serialize_with_faults(rng, record),
        }
        for index, (record, posted_at) in enumerate(
            sorted(records, key=lambda post: post[1])
        )
    ]


def _make_snapshot(
    rng: random.Random, index: int, records: list[tuple[dict, object]]
) -> dict:
    start = rng.randrange(len(records))
    sample = [record for record, _ in records[start : start + rng.choice([5, 60, 300])]]
    body = json.dumps(
        [*sample, {}, {**sample[0], "price": "n/a"}, {**sample[0], "volume": None}]
    )
    edge_case_bodies = [
        None,
        "[]",
        body[:-5],
        body + "]",
        json.dumps(sample[0]),
        json.dumps([*sample, None]),
    ]
    return {
        "refresh_id": 11 * index,
        "chosen_symbol": rng.choice(["BTCUSDT", "ETHUSDT", "ethusdt", "ZERO", None]),
        "status": rng.choice([200] * 8 + [500, None]),
        "body": edge_case_bodies[index] if index < len(edge_case_bodies) else body,
        "fetched_at": at(60 * index),
    }


def _make_models(rng: random.Random) -> list[dict]:
    units_by_symbol = {
        "BTCUSDT": 3,
        "ETHUSDT": 1,
        "ÄÖ₮": 2,
        "FLAT": 2,
        "ZERO": 2,
        "BELOW": 2,
        "UNUSED": 2,
    }
    return [
        *(make_model(rng, symbol, units) for symbol, units in units_by_symbol.items()),
        {**make_model(rng, "AAA", 2), "dense_bias": math.nan},
        {**make_model(rng, "TINYUSDT", 2), "units": 3},
        {**make_model(rng, "btcusdt", 1), "dense_kernel": [None]},
        make_model(rng, "", 0),
    ]
