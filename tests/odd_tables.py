"""Small edge-case tables with malformed text, ties, rounding midpoints, hot keys, duplicates and out-of-range dates.

All values are synthetic, and the invalid ones are intentional.
"""

import hashlib
import json
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.schemas import EXCHANGE_FIELDS, INPUT_SCHEMAS, OHLC
from tests.builders import EXCHANGE_HEADER, HISTORY_HEADER, make_bar

MALFORMED_VALUES = [
    *(
        None,
        "",
        "  ",
        "-",
        "NaN",
        "1,250.00",
        "1e3",
        ".5",
        "5.",
        "\t7",
        "7\n",
        "١٢",
        "123456789012",
        "x" * 3000,
    ),
    *(
        "0",
        "-1",
        "+3",
        " 4 ",
        "0.000000004",
        "0.000000005",
        "-0.000000005",
        "99999999999.999999995",
        "1." + "9" * 60,
    ),
    *(
        "2023-02-30",
        "2023-1-5",
        "1899-12-31",
        "31-Feb-2023",
        "01-nOV-2023",
        "1-Nov-2023",
        "2023-10-29 18:30:00Z",
    ),
    *(
        "2023-10-29 24:00:00Z",
        "2023-10-29 10:00:00",
        "1900-01-01 00:00:00+05:30",
        "2023-10-29T23:59:59-08:00",
    ),
]
SYMBOLS = [f"S{index:02d}" for index in range(28)] + [
    "s01",
    " PAD ",
    "ÉCRU",
    "\U0001d400",
    "Ａ",
    "A",
    "A.NS",
]
SESSIONS = [
    day
    for n in range(0, 420, 3)
    if (day := date(2024, 12, 5) + timedelta(n)).weekday() < 6
]


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], files: int = 1
) -> Path:
    """Write each input table as ``files`` Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return output_dir


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for all twelve input tables."""
    generator = _TableGenerator(seed)
    prices = generator.prices()
    runs, candidates = generator.rankings(prices)
    return {
        "history_rows": generator.history(),
        "exchange_rows": generator.exchange(),
        "price_uploads": generator.uploads(),
        "portfolio_trades": generator.trades(),
        "universe_rows": generator.universes(),
        "daily_prices": prices,
        "recommendations": generator.recommendations(prices),
        "ranking_runs": runs,
        "ranking_candidates": candidates,
        "run_events": generator.run_events(),
        "refresh_results": generator.refreshes(),
        "metric_events": generator.metrics(),
    }


def _make_evening_timestamp(day: date) -> datetime:
    return datetime.combine(day, time(18), UTC)


def _add_line_numbers(lines: list[dict], **location: object) -> list[dict]:
    return [
        {**line, **location, "line_number": line_number}
        for line_number, line in enumerate(lines, 2)
    ]


class _TableGenerator(random.Random):
    def pick(self, *options: object):
        return self.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def spoiled(self, fields: dict, error_rate: float) -> dict:
        return (
            {**fields, self.choice(list(fields)): self.choice(MALFORMED_VALUES)}
            if self.chance(error_rate)
            else fields
        )

    def raw_bar(self) -> dict:
        low, open_price, close, high = sorted(
            self.randint(9990, 10030) / 100 for _ in range(4)
        )
        return dict(zip(OHLC, map(str, (open_price, high, low, close))))

    def moment(self) -> datetime:
        return datetime(2025, 12, 31, 22, tzinfo=UTC) + timedelta(
            minutes=30 * self.randrange(8)
        )

    def history(self) -> list[dict]:
        names = [
            "S01.NS.csv.gz",
            "s01.NS.csv.gz",
            "S01.csv.gz",
            " S02 .NS.csv.gz",
            "S03.NS.CSV.GZ",
            "S03.csv.gz",
        ]
        files = [
            (name, HISTORY_HEADER)
            for name in (*names, ".NS.csv.gz", "notes.txt", "écru.NS.csv.gz")
        ]
        header_suffixes = [",Capital Gains", ",Close", ", close", ",", ",Adj Close"]
        files += [
            (f"S1{index}.NS.csv.gz", HISTORY_HEADER + suffix)
            for index, suffix in enumerate(header_suffixes)
        ]
        rows = []
        for name, header in files:
            error_rate, lines = self.pick(0, 0.1, 0.5), []
            for offset in range(self.pick(1, 20, 40)):
                day = date(2023, 10, 1) + timedelta(
                    offset - self.pick(0, 0, 0, 0, 0, 0, 1, 3)
                )
                fields = {
                    "raw_date": f"{day}{self.pick(' 00:00:00+05:30', 'T18:30:00Z', ' 13:29:59-05:00')}",
                    "volume_qty": self.pick("0", "10", "10", "10", "10"),
                    "dividends": self.pick("0.0", "0.0", "1.5"),
                    "stock_splits": self.pick("0.0", "0.0", "0.0", "2", "0.1"),
                }
                lines.append(self.spoiled({**fields, **self.raw_bar()}, error_rate))
            rows += _add_line_numbers(lines, source_file=name, header_line=header)
        return [
            *rows,
            {
                **rows[0],
                "source_file": "S11.NS.csv.gz",
                "line_number": 10**12,
                "header_line": "",
            },
        ]

    def exchange(self) -> list[dict]:
        rows = []
        for day in (
            date(2023, 10, 27),
            date(2023, 10, 30),
            date(2023, 11, 1),
            date(2024, 1, 8),
            date(2024, 1, 9),
        ):
            listings = [
                ("S01", " EQ"),
                ("s02", " EQ"),
                ("S10", "EQ "),
                ("S01", " BE"),
                ("S03", " eq"),
                (None, " BE"),
            ]
            session_lines = [
                dict.fromkeys(EXCHANGE_FIELDS, " 10")
                | self.raw_bar()
                | {"symbol": symbol, "series": series, "date1": f" {day:%d-%b-%Y}"}
                for symbol, series in listings
            ]
            variants = [
                session_lines,
                [
                    {**line, "close_price": line["close_price"] + "00"}
                    for line in reversed(session_lines)
                ],
                session_lines[1:],
                [*session_lines, {**session_lines[1], "symbol": "S02"}],
                [
                    *session_lines,
                    {**session_lines[0], "symbol": "S09", "date1": "02-Nov-2023"},
                ],
                session_lines[3:],
                *[
                    [self.spoiled(line, 0.6) for line in session_lines]
                    for _ in range(3)
                ],
            ]
            for feed, file_count in (
                ("a", 9),
                ("b", 2),
                ("c", 1),
                ("d", int(day.year == 2023)),
            ):
                for index, lines in enumerate(self.sample(variants, file_count)):
                    received_at = datetime(2023, 12, 1, tzinfo=UTC) + timedelta(
                        microseconds=self.pick(-1, 0, 10**12)
                    )
                    header = EXCHANGE_HEADER + self.pick(
                        "", "", ", LOT SIZE", ",symbol"
                    )
                    file_metadata = {
                        "feed": feed,
                        "source_file": f"{day:%d%m%Y}-{index}.csv.gz",
                    }
                    rows += _add_line_numbers(
                        lines,
                        **file_metadata,
                        header_line=header,
                        received_at=received_at,
                    )
        return [*rows, {**rows[0], "feed": "e", "series": None}]

    def uploads(self) -> list[dict]:
        rows = []
        for index in range(40):
            lines = [
                {
                    **self.raw_bar(),
                    **dict.fromkeys(("source_name", "source_file", "run_id"), " desk "),
                    "exchange": "MAIN",
                    "symbol": self.pick("S01", " s01 ", "S02", "NEW"),
                    "trade_date": str(self.choice(SESSIONS[:6])),
                    "volume_qty": "0",
                    "currency": "INR",
                    "price_basis": "raw",
                    "source_hash": self.pick("", "abc"),
                    "ingested_at": self.pick(
                        "2020-01-01T00:00:00Z",
                        "2020-01-01 05:30:00+05:30",
                        "2027-01-01T00:00:00Z",
                    ),
                    "dataset_version": self.pick("eod-v1", "eod-v1", "eod-v2"),
                }
                for _ in range(self.randint(1, 6))
            ]
            rows += _add_line_numbers(
                [self.spoiled(line, 0.6 * (index % 2)) for line in lines],
                upload_file=f"u{index}.csv",
            )
        return rows

    def trades(self) -> list[dict]:
        rows = []
        for index in range(40):
            lines = []
            for _ in range(25):
                is_hot_key = self.chance(0.35)
                fields = {
                    "transaction_id": f"{self.pick('t', 'T', ' t')}{self.randrange(4000)}",
                    "account_id": (
                        "hot"
                        if is_hot_key
                        else self.pick("a", "A", " b", "c", "d", "e", "f", "g")
                    ),
                    "symbol": (
                        "S01" if is_hot_key else self.choice([*SYMBOLS, "UNPRICED"])
                    ),
                    "trade_date": str(
                        date(2024, 11, 20)
                        + timedelta(self.randrange(0, 450, self.pick(1, 50)))
                    ),
                    "side": self.pick("BUY", "buy", " Buy ", "BUY", "SELL", "sell"),
                    "quantity": self.pick("1", "1", "2.5", "10"),
                    "unit_price": self.pick("99.5", "100", "131.25"),
                    "fees": self.pick("0", "1.1"),
                }
                lines.append(self.spoiled(fields, 0.5 * (index % 5 == 0)))
            rows += _add_line_numbers(
                [*lines, *rows[-1:]], source_file=f"book-{index}.csv"
            )
        opening_trade = {
            "transaction_id": "first",
            "account_id": "hot",
            "symbol": "S01",
            "trade_date": "2024-01-01",
        }
        amounts = {"side": "BUY", "quantity": "50", "unit_price": "90", "fees": "0"}
        return rows + _add_line_numbers(
            [opening_trade | amounts], source_file="opening.csv"
        )

    def universes(self) -> list[dict]:
        symbols_by_file = {
            "all.csv": [*SYMBOLS[:28], "écru", "\U0001d400", "Ａ", "UNPRICED"],
            "some.csv": [f" {symbol.lower()}" for symbol in SYMBOLS[:14]],
            "few.csv": SYMBOLS[:3],
            "unpriced.csv": ["UNPRICED"],
            "blank.csv": ["S01", " ", "S01", None],
            "repeat.csv": ["S01", "S02", "s01 ", ""],
        }
        return [
            row
            for name, symbols in symbols_by_file.items()
            for row in _add_line_numbers(
                [{"symbol": symbol} for symbol in symbols], universe_file=name
            )
        ]

    def prices(self) -> list[dict]:
        sector_returns = {
            day: [self.gauss(0, 0.02) for _ in range(3)] for day in SESSIONS
        }
        partial_histories = {
            5: SESSIONS[:60],
            6: SESSIONS[-15:],
            7: SESSIONS[:-4],
        }  # Delisted, newly listed, stale
        price_cycles = {
            2: ["50"] * 3,
            3: ["50"] * 3,
            4: ["200", "200.000001", "199.999999"],
            8: ["100", "102", "98"],
        }
        rows = []
        for index, symbol in enumerate(SYMBOLS):
            price = 100.0
            for day_index, day in enumerate(partial_histories.get(index, SESSIONS)):
                price *= 1 + sector_returns[day][index % 3] + self.gauss(0, 0.018)
                close = Decimal(
                    price_cycles[index][day_index % 3]
                    if index in price_cycles
                    else f"{price:.2f}"
                )
                versions = ["eod-v1"] * self.pick(0, *[1] * 25, *[2] * 6)
                versions += ["eod-v2"] * (index % 9 == 1 and self.chance(0.9))
                for version in versions:
                    error_factor = (
                        self.pick(2, 0, -1)
                        if index % 4 == 2 and index > 9 and self.chance(0.05)
                        else 1
                    )
                    rows.append(
                        self.stored(
                            symbol,
                            day,
                            close * error_factor / (10**6 if index == 9 else 1),
                            version,
                        )
                    )
        alt_exchange_rows = [
            make_bar("S01", day, "0.00000001", exchange="ALT", dataset_version="pilot")
            for day in SESSIONS[:50:2]
        ]
        return rows + alt_exchange_rows + [rows[150]] * 2000

    def stored(self, symbol: str, day: date, close: Decimal, version: str) -> dict:
        ingested_at = _make_evening_timestamp(
            day + timedelta(self.pick(0, 0, 0, 0, 1, 45))
        )
        volume = self.pick(*[100] * 6, 101, 0, 500, 503, -1)
        return make_bar(
            symbol,
            day,
            close,
            dataset_version=version,
            ingested_at=ingested_at,
            volume_qty=volume,
        )

    def signal(self, bar: dict) -> dict:
        return {
            "exchange": bar["exchange"],
            "symbol": self.pick(*[bar["symbol"]] * 19, "UNPRICED"),
            "action": self.pick("BUY", "SELL", "HOLD", "buy"),
            "as_of_date": bar["trade_date"] + timedelta(self.pick(0, 0, 1, 4, -1)),
            "price_date": bar["trade_date"] + timedelta(self.pick(0, 0, 0, 0, 1)),
            "reference_price": bar["close_price"],
            "score": Decimal(self.randrange(-1, 12)) / 10,
            "strategy_name": self.pick("baseline_momentum", "other"),
            "strategy_version": "v1",
            "input_dataset_version": bar["dataset_version"],
        }

    def recommendations(self, prices: list[dict]) -> list[dict]:
        ids = [f"r{index}" for index in range(400)] + [
            "baseline_momentum:v1:hot:MAIN:S01:2026-01-20:advice-20260120"
        ]
        return [
            self.signal(bar)
            | {
                "recommendation_id": rec_id,
                "account_id": self.pick("hot", "a", "b"),
                "currency": "INR",
                "rationale": "",
            }
            | {
                "created_at": _make_evening_timestamp(
                    bar["trade_date"] + timedelta(self.pick(0, 0, 1, -40, 60))
                ),
                "run_id": "old",
            }
            for rec_id, bar in zip(ids, self.sample(prices, len(ids)))
        ]

    def rankings(self, prices: list[dict]) -> tuple[list[dict], list[dict]]:
        runs, candidates = [], []
        for index, day in enumerate([*SESSIONS[::8], SESSIONS[-1]]):
            bars_by_symbol = {
                row["symbol"]: row
                for row in prices
                if row["trade_date"] == day and row["exchange"] == "MAIN"
            }
            sampled_bars = self.sample(
                list(bars_by_symbol.values()), self.pick(3, 22, 27)
            )
            run_candidates = [
                self.signal(row)
                | {
                    "ranking_run_id": f"k{index}",
                    "momentum_return": Decimal(0),
                    "rank_no": rank,
                }
                for rank, row in enumerate(sampled_bars, 0 if index == 1 else 1)
            ]
            hash_input = "\n".join(
                sorted(
                    candidate["symbol"].strip().upper() for candidate in run_candidates
                )
            )
            digest = hashlib.sha256(hash_input.encode()).hexdigest() + "\n" * (
                index == 2
            )
            run = {
                **run_candidates[0],
                "as_of_date": day,
                "created_at": _make_evening_timestamp(day),
                "universe_hash": digest,
            }
            runs += [
                run
                | {
                    "max_price_age_days": 7,
                    "eligible_candidate_count": len(run_candidates),
                }
            ] * (index != 3)
            candidates += {4: [], 5: run_candidates[1:]}.get(index, run_candidates)
        return runs, candidates

    def outcome(self) -> dict:
        return {
            "status": self.pick(
                "RUNNING",
                "COMPLETED",
                "COMPLETED_WITH_WARNINGS",
                "FAILED",
                "FAILED",
                "failed",
            ),
            "started_at": self.moment(),
            "files_discovered": 3,
            "files_processed": self.pick(2, 3),
            "valid_rows": self.pick(0, 95, 99, 1000, -7),
            "rejected_rows": self.pick(0, 1, 5),
            "error_message": self.pick(None, None, "", "disk full"),
        }

    def run_events(self) -> list[dict]:
        full_context = {
            "inputs": ["é", 'a"b'],
            "limits": {"n": 1},
            "scheduler": {"task": "x"},
            "is_backfill": False,
        }
        contexts = [
            None,
            "",
            "not set",
            "7",
            '{"inputs": ["a',
            '{"is_backfill": true, "limits": {',
            "{}",
        ]
        contexts += [
            json.dumps(value)
            for value in (
                full_context,
                [full_context],
                {"Inputs": ["a"], "inputs": [], "limits": None},
            )
        ]
        events = [
            self.outcome()
            | {
                "event_id": index,
                "run_id": self.pick(
                    "hot", f"run{self.randrange(70)}", f"run{self.randrange(70)}"
                ),
            }
            | {
                "job_name": f"job{self.randrange(20)}",
                "input_dataset_version": "v",
                "written_at": self.moment(),
            }
            | {
                "finished_at": self.pick(None, self.moment()),
                "max_trade_date": self.pick(None, *SESSIONS[:3]),
            }
            | {"context_json": self.choice(contexts)}
            for index in range(240)
        ]
        return events + self.sample(events, 40)

    def refreshes(self) -> list[dict]:
        return [
            self.outcome()
            | {
                "run_id": f"refresh{index}",
                "feed": f"feed{self.randrange(25)}",
                "finished_at": self.moment(),
            }
            | {"files_failed": 1, "duplicate_files_skipped": 0}
            | {"freshness_status": "FRESH", "quality_status": "HEALTHY"}
            for index in range(90)
        ]

    def metrics(self) -> list[dict]:
        def make_tag() -> dict | None:
            value = self.pick(
                "a/b",
                "a/b",
                None,
                "",
                "né",
                "n =%*\\ ",
                "y" * 400,
                "..",
                "__HIVE_DEFAULT_PARTITION__",
            )
            tag = {
                "tag_key": self.pick(
                    "job", "job", "table", "layer", "Layer", "env", None
                ),
                "tag_value": value,
            }
            return None if self.chance(0.1) else tag

        events = [
            {
                "metric_id": index,
                "ts": self.moment(),
                "metric_name": self.pick("rows", "time"),
                "metric_type": "gauge",
            }
            | {
                "metric_value": self.pick(
                    1.0, 2.5, -3.0, 0.0, float("nan"), float("inf"), -float("inf")
                )
            }
            | {
                "tags": (
                    None
                    if self.chance(0.1)
                    else [make_tag() for _ in range(self.randrange(6))]
                )
            }
            for index in range(200)
        ]
        return events + self.sample(events, 40) + events[:1] * 100
