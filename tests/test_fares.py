"""The fares table follows the newest search, in whatever order and batches the offers (made up here) arrive."""

from __future__ import annotations

import json
from datetime import date, datetime

from railyard.session import new_output_dir
from railyard.sources.schemas import OFFERS
from railyard.streaming.fares import latest_fares_stream


def offer(price):
    return json.dumps({"price": {"grandTotal": price}, "itineraries": [{"duration": "PT2H", "segments": [{}]}]})


def test_newest_search_wins(spark):
    day = date(2026, 6, 1)

    def row(fetch, hour, rank, price, origin="PAR"):
        return fetch, origin, "BER", day, rank, datetime(2026, 5, 1, hour), offer(price)

    batches = [
        [row(3, 9, 2, "90.00"), row(3, 9, 1, "90.00"), row(1, 7, 1, "20.00")],
        [row(2, 8, 1, "10.00"), row(4, 10, 1, "N/A"), row(3, 9, 1, "90.00"), row(5, 6, 1, "70.00", "LYS")],
        [row(3, 9, 3, "89.999"), row(6, 9, 1, "1.00", "LYS")],
    ]
    base = new_output_dir(spark, "fares-test")
    want = [{"PAR": (3, 1)}, {"PAR": (3, 1), "LYS": (5, 1)}, {"PAR": (3, 3), "LYS": (6, 1)}]
    for rows, expected in zip(batches, want, strict=True):
        spark.createDataFrame(rows, OFFERS).coalesce(1).write.mode("append").parquet(f"{base}/offers.parquet")
        found = latest_fares_stream(spark, base).collect()
        assert {r["origin"]: (r["fetch_id"], r["rank"]) for r in found} == expected and len(found) == len(expected)
