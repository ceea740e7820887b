"""A small synthetic market dataset with deliberately dirty data.

Prices and volumes are drawn from short lists so that ties are common. The data is skewed: one
ticker and one index account for a third of the events. Dates include times of day, DST transitions
and distant sentinel values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
STOCKS = ["HOT", "NA", "ÉCO", "B.B", "7203", *(f"S{i}" for i in range(9))]
FUNDS = ["QQQ", "ZBROAD", "ZTECH"]
START, DAYS = datetime(2022, 2, 1), 300
TYPES = (
    ["adhoc"] * 8 + ["ANNUAL"] * 6 + [" Annual\u00a0", None, " ", 'a, "b"\r\nc\\', "#x"]
)


class _RandomValueGenerator(random.Random):
    def rarely(self, default, *edge_cases, chance=0.06):
        return self.choice(edge_cases) if self.random() < chance else default

    def day(self) -> datetime:
        return START + timedelta(self.randrange(-10, DAYS + 10))

    def timed(self, day: datetime) -> datetime:
        return day + timedelta(minutes=self.rarely(0, 150, 960, 1035, chance=0.12))

    def date_text(self, timestamp: datetime) -> str | None:
        variants = [timestamp.isoformat(" ")]
        if not timestamp.hour:
            variants += [
                timestamp.date().isoformat(),
                f"\u2003{timestamp:%m/%d}/{timestamp.year:04}\n",
            ]
        malformed = (
            "",
            "2022-02-30",
            "2022-3-1",
            "44197",
            "2022-03-01T00:00:00",
            "3/1/2022",
            None,
        )
        return self.rarely(self.choice(variants), *malformed, chance=0.03)

    def spelled(self, symbol: str) -> str | None:
        return self.rarely(
            symbol, symbol.lower(), f"\t{symbol}\u3000", " ", None, chance=0.1
        )

    def ticker(self) -> str | None:
        random_symbol = self.choice([*STOCKS, "QQQ", "GHOST"])
        return self.spelled("HOT" if self.random() < 1 / 3 else random_symbol)

    def number(self, *values: float) -> float | None:
        return self.rarely(
            float(self.choice(values)), None, NAN, INF, 0.0, -8.0, chance=0.04
        )

    def price(self) -> float | None:
        return self.number(15, 15.5, 16, 16.25, 17)


def write_edge_case_market(output_dir: Path, seed: int = 7) -> str:
    """Write all tables except the workbooks to ``output_dir``, each in random row order."""
    rng = _RandomValueGenerator(seed)
    events = [_generate_event(rng, 3 * i) for i in range(400)]
    events += [{**rng.choice(events), "event_id": 3 * i + 1} for i in range(40)]
    tables = {
        "daily_bars": _generate_bars(rng),
        "index_events": events,
        "action_feed": _add_duplicates(
            rng, [_generate_message(rng, i) for i in range(400)]
        ),
        "bar_corrections": _add_duplicates(
            rng, [_generate_correction(rng, i) for i in range(500)]
        ),
        "corporate_actions": _add_duplicates(
            rng, [_generate_notice(rng, i) for i in range(150)]
        ),
        "symbol_changes": _add_duplicates(rng, _generate_symbol_changes(rng)),
        "listings": [_generate_listing(rng, i) for i in range(60)],
        "sector_hedges": [
            {"sector": sector, "hedge_symbol": fund}
            for sector, fund in [("tech", "ZTECH"), ("oil", "ZFUEL"), ("water", None)]
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _add_duplicates(rng: _RandomValueGenerator, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _generate_bars(rng: _RandomValueGenerator) -> list[dict]:
    keys = []
    for symbol in [*STOCKS, *FUNDS, *["QQQ"] * 6]:
        start_offset, end_offset = (
            rng.choices(range(60), k=2) if symbol.startswith("S") else (0, 0)
        )
        days = [
            START + timedelta(day) for day in range(start_offset, DAYS - end_offset)
        ]
        halted_days = days[70:150] if symbol == "S1" else []
        trading_days = [
            day for day in days if day.weekday() < 5 and day not in halted_days
        ]
        keys += [
            (symbol, rng.timed(day)) for day in trading_days if rng.random() < 0.96
        ]
    keys = [key for key in keys if key[0] != "QQQ" or key[1].day != 17]
    keys += rng.choices(keys, k=300)
    rng.shuffle(keys)

    def generate_price(symbol: str, timestamp: datetime) -> float | None:
        if symbol == "S2" and timestamp.month == 6:
            return rng.number(16)
        return rng.rarely(rng.price(), 8.0, 33.0, chance=0.02)

    return [
        {
            "bar_id": 2 * i - 100,
            "bar_date": rng.date_text(timestamp),
            "symbol": rng.spelled(symbol),
            "open_daily": generate_price(symbol, timestamp),
            "close_daily": generate_price(symbol, timestamp),
            "volume_daily": rng.rarely(
                rng.choice([100, 200, 300, 5000]), None, 0, -1, 2**40
            ),
        }
        for i, (symbol, timestamp) in enumerate(keys)
    ]


def _generate_event_dates(rng: _RandomValueGenerator) -> tuple[datetime, datetime]:
    ann_date = rng.rarely(
        rng.day(), datetime(2022, 3, 13), datetime(2022, 9, 23), chance=0.3
    )
    eff_date = ann_date + timedelta(rng.choice([-3, 0, 1, 2, 5, 10, 10, 14, 45]))
    return (
        rng.rarely(
            rng.timed(ann_date), datetime(1900, 1, 1), datetime(1970, 1, 1), chance=0.02
        ),
        rng.rarely(rng.timed(eff_date), datetime(9999, 12, 31), chance=0.02),
    )


def _generate_event(rng: _RandomValueGenerator, event_id: int) -> dict:
    ann_date, eff_date = _generate_event_dates(rng)
    return {
        "event_id": event_id,
        "index_code": rng.rarely(rng.choice(["ALL", "ALL", "MID"]), None, "all"),
        "ann_date_after_close": rng.date_text(ann_date),
        "eff_date_morning_of": rng.date_text(eff_date),
        "add_ticker": rng.ticker(),
        "del_ticker": rng.ticker(),
        "event_type": rng.rarely(rng.choice(TYPES), f"rare{event_id}", chance=0.02),
        "trade_est_mm": rng.number(1, 5, 5, 20, 300),
        "received_at": rng.day(),
    }


def _generate_message(rng: _RandomValueGenerator, action_id: int) -> dict:
    ann_date, eff_date = _generate_event_dates(rng)
    return {
        "action_id": action_id,
        "index_code": rng.rarely("ALL", None, "MID", chance=0.3),
        "ann_date": rng.rarely(ann_date, None),
        "eff_date": rng.rarely(eff_date, None),
        "ticker": rng.ticker(),
        "action_text": rng.choice(
            ["add", "Addition ", "del", "DROP", "deletion", "hold", "", None]
        ),
        "event_type": rng.choice(TYPES),
        "trade_est_mm": rng.number(1, 20),
        "received_at": rng.day(),
    }


def _generate_correction(rng: _RandomValueGenerator, correction_id: int) -> dict:
    issued_at = datetime(2022, 3, 12, 1, 30) + timedelta(
        hours=rng.choice([0, 1, 24, 25, 72])
    )
    return {
        "correction_id": correction_id,
        "trade_day": rng.rarely(rng.day().date(), None, START.date(), chance=0.3),
        "ticker": rng.ticker(),
        "px_open": rng.price(),
        "px_close": rng.price(),
        "shares_traded": rng.number(100, 250.5),
        "is_cancel": rng.choice([True, False, False, None]),
        "issued_at": issued_at,
        "received_at": issued_at
        + timedelta(0, rng.choice([-0.5, 3600, 3600.000001, 900_000.9])),
    }


def _generate_notice(rng: _RandomValueGenerator, notice_id: int) -> dict:
    return {
        "notice_id": notice_id,
        "symbol": rng.ticker(),
        "ex_date": rng.rarely(
            rng.day().date(), None, datetime(2022, 3, 16).date(), chance=0.2
        ),
        "notice_type": rng.choice(["split", " Dividend", "dividend", "merger", None]),
        "split_ratio": rng.number(0.5, 2),
        "cash_per_share": rng.number(0.25, 1),
    }


def _generate_symbol_changes(rng: _RandomValueGenerator) -> list[dict]:
    rename_chain = [f"OLD{i}" for i in rng.sample(range(90), 90)] + [
        "GHOST",
        "S2",
        "S3",
    ]
    edge_cases = [
        ("S4", "S5"),
        ("S5", "S4"),
        ("S6", "S6"),
        ("S7", None),
        ("S8", "QQQ"),
        ("NA", "QQQ"),
    ]
    return [
        {
            "change_id": i,
            "old_symbol": old.lower(),
            "new_symbol": new,
            "changed_on": rng.choice([None, START.date(), rng.day().date()]),
        }
        for i, (old, new) in enumerate(
            [*zip(rename_chain, rename_chain[1:]), *edge_cases]
        )
    ]


def _generate_listing(rng: _RandomValueGenerator, listing_id: int) -> dict:
    return {
        "listing_id": listing_id,
        "symbol": rng.spelled(rng.choice(STOCKS)),
        "sector": rng.choice(
            ["tech", "tech", " TECH", "oil", "water", "toys", " ", None]
        ),
        "valid_from": rng.choice([START.date(), START.date(), rng.day().date(), None]),
    }
