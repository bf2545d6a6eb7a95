"""Small synthetic tables covering the edge cases the schemas allow. The malformed data is intentional.

Values are drawn from small pools to make ties frequent. Timestamps lie on a 12-hour grid, plus or minus a
microsecond, to exercise both sides of every inclusive and exclusive boundary.
"""

import json
import random
from datetime import timedelta
from itertools import product

from offerlake.collection.queries import SECOND_LAYOUT
from offerlake.schemas import TABLES
from tests.builders import SOURCE, WALL_HTML, at, card, json_line, write_parquet, offer

ITEMS = ["MLB1", "MLB2", "MLB123456", "MLB-123456", "MLB-654321", "MLB-777777"]
PRICES = [0, 9, 90, 100, 100, 100, 110, 110, 194.65, 550, "9999999999999.99"]
ORIGINALS = [None, 100, 110, 200, 200, 200, 550.01]
SELLERS = [
    None,
    "",
    " ",
    "Loja José",
    "loja\u00a0 jose\u0301",
    "Zeta",
    "\uff21",
    "\U0001f600",
    "Zeta ",
]
BADGES = [None, None, "COMUM", "OFERTA DO DIA", "OFERTA RELÂMPAGO"]
TITLES = [
    "",
    "—",
    "Fone",
    "FONE",
    'Fone "Azul"\n5G',
    "fone  azul 5g",
    "Fone Azul 5G Pro",
    '\\ ,"price":1 \U0001f600',
]
SOURCES = [
    SOURCE,
    f"{SOURCE}&x=1",
    "https://shop.example/?x=1&category=MLB9",
    "https://shop.example/?Category=MLB9",
]
CATEGORIES = [
    ("MLB1051", "Celulares e Telefones"),
    ("MLB9", "A/B = 50%"),
    ("GERAL", ""),
]
STATUSES = [None, 200, 200, 299, 300, 403, 429, 501, 503]
CARD_TEXTS = {
    "title": [None, "\u00a0", " Fone\u2003", "Fone  Azul", "Capa", "Capa"],
    "url": [
        None,
        "",
        "/MLB-12345",
        "/MLB-123456?r=/p/MLB7",
        "/p/mlb1",
        "/p/MLB1",
        "/x/MLB-1234567-y",
        "/p/MLB2",
    ],
    "price_fraction": [
        None,
        "R$",
        "0",
        "-5",
        "1.299",
        "194",
        "1" * 17,
        "0" * 30 + "7",
        "٣",
        "179",
        "99",
    ],
    "price_cents": [None, "", "5", "999", "65", "75", "x"],
    "previous_fraction": [None, "", "200", "200", "1.299,90", "9" * 16],
    "previous_cents": [None, "00", "9"],
    "seller": [
        None,
        "Por",
        "Por ",
        "Porto",
        "POR \u00a0Loja",
        "Por\u00a0Loja",
        " por por x ",
    ],
    "image_data_src": [None, "", "data:image/gif", "https://img.example/a"],
    "image_src": [None, "", "data:image/gif", "https://img.example/b"],
    "highlight": [None, "MAIS VENDIDO", " oferta\u00a0 do\ndia "],
    "countdown": [None, "", "Oferta relâmpago"],
}


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, first_day, last_day):
        half_days = self.random.randint(2 * first_day, 2 * last_day)
        return at(
            12 * half_days,
            minutes=self.pick([0, 0, 0, 20]),
            microseconds=self.pick([-1, 0, 0, 0, 1]),
        )

    def runs(self, count, first_day=-3, last_day=20):
        timestamps = [self.time(first_day, last_day) for _ in range(count * 2 // 3)]
        run_ids = self.random.sample(range(1000), count)
        return [
            {
                "execution_id": f"{n:06}e1",
                "run_ts": self.pick(timestamps),
                "landed_at": self.time(0, 30),
            }
            for n in run_ids
        ]

    def places(self, runs, pages):
        for run, source_index in product(runs, range(3)):
            collected_at = run["run_ts"] - timedelta(microseconds=self.pick([0, 0, 1]))
            source_fields = {
                "source": self.pick(SOURCES),
                "source_index": source_index,
                "collected_at": collected_at,
            }
            yield from (
                run | source_fields | {"page": page}
                for page in pages
                if self.random.random() < 0.9
            )

    def offer(self, items=ITEMS, **overrides):
        category, category_name = self.pick(CATEGORIES)
        defaults = {
            "marketplace": self.pick(["mercado_livre"] * 5 + ["outra"]),
            "seller": self.pick(SELLERS),
            "promotion_type": self.pick(BADGES),
            "title": self.pick(TITLES),
            "category": category,
            "category_name": category_name,
        }
        return offer(
            self.pick(items),
            self.pick(PRICES),
            self.pick(ORIGINALS),
            **defaults | overrides,
        )

    def staged(self, run, line_no):
        collected_at = run["run_ts"] - self.pick(
            [timedelta(0)] * 3 + [timedelta(microseconds=1), timedelta(days=8)]
        )
        return self.offer(
            ITEMS[:3] + ["MLB5"], **run, line_no=line_no, collected_at=collected_at
        )

    def offer_pages(self):
        for page_fields in self.places(self.runs(15), range(1, 7)):
            html = "".join(
                card(
                    self.pick(ITEMS[:5]),
                    self.pick([90, 100]),
                    self.pick(ORIGINALS),
                    badge=self.pick(BADGES) or "",
                )
                for _ in range(self.pick([0, 1, 1, 1, 2, 2, 2, 3]))
            )
            if self.random.random() < 0.1:
                html = html.replace(*self.pick(list(SECOND_LAYOUT.items())))
            html = self.pick(
                [html] * 12 + [html + WALL_HTML, html + WALL_HTML, WALL_HTML, None]
            )
            status = self.pick([200] * 40 + STATUSES)
            yield page_fields | {
                "status": status,
                "final_url": self.pick([SOURCE, None]),
                "html": html,
            }

    def offer_cards(self):
        for page_fields, card_index in product(
            self.places(self.runs(12), [1, 2]), range(6)
        ):
            yield page_fields | {"card_index": card_index} | {
                name: self.pick(texts) for name, texts in CARD_TEXTS.items()
            }

    def offer_sightings(self):
        for page_fields in self.places(self.runs(60, 0, 27), [1, 2, 11]):
            for card_index in range(self.pick([0, 1, 1, 3])):
                yield self.offer(
                    ITEMS + [f"MLB{self.random.randrange(10, 50)}"] * 4,
                    **page_fields,
                    card_index=card_index,
                )

    def staged_offers(self):
        return (
            self.staged(run, line_no)
            for run, line_no in product(self.runs(24), range(1, 9))
        )

    def staged_lines(self):
        for run, line_no in product(self.runs(18), range(1, 6)):
            row = self.staged(run, line_no)
            valid_line = json_line(row)
            invalid_lines = [
                valid_line[:-9],
                f"{valid_line} x",
                "[]",
                json_line(row, title=None),
                json_line(row, price="1,5"),
            ]
            tolerated_lines = ["", " \t", json_line(row, price=12345678.5, url=7)]
            yield row | {
                "line": self.pick(
                    [valid_line] * 40 + tolerated_lines * 3 + invalid_lines
                )
            }

    def price_history(self):
        rows_by_key = {}
        for _ in range(110):
            timestamps = sorted(
                self.pick([self.time(-8, 2), self.time(-4, -1), self.time(-31, -29)])
                for _ in range(3)
            )
            timestamps = self.pick([timestamps] * 9 + [timestamps[::-1]])
            timestamp_fields = dict(
                zip(
                    ["collected_at", "inserted_at", "last_seen_at"],
                    timestamps,
                    strict=True,
                )
            )
            rare_item_id = (
                f"MLB{self.pick(['', '-'])}{self.random.randrange(100000, 100020)}"
            )
            image_url = self.pick(
                [None, "", None, f"https://img.example/{self.random.randrange(40)}"]
            )
            run_id = f"{self.random.randrange(14):08}"
            row = self.offer(
                ITEMS + [rare_item_id] * 6,
                execution_id=run_id,
                image_url=image_url,
                **timestamp_fields,
            )
            row["title"] = self.pick(
                [row["title"], f"Item {row['item_id']}", f"Item {row['item_id']}"]
            )
            row["discount_percent"] = self.pick(
                [row["discount_percent"]] * 6 + [None, 0.0, 33.35]
            )
            rows_by_key[row["dedupe_key"]] = row
        return [*rows_by_key.values(), offer("MLB3", dedupe_key="misspelt", hours=-24)]

    def fetch_attempts(self):
        started_at = at()
        for page_fields in self.places(self.runs(6), [1, 2, 3, 255, 256]):
            for attempt in sorted(
                self.random.sample([1, 2, 3, 4, 300], self.pick([1, 1, 2, 3]))
            ):
                started_at += timedelta(
                    seconds=self.pick([1.5, 2, 10]) + 0.25,
                    microseconds=self.pick([-1, 0, 1]),
                )
                status = self.pick(STATUSES)
                yield page_fields | {
                    "attempt": attempt,
                    "started_at": started_at,
                    "duration_ms": 250,
                    "status": status,
                }

    def collector_logs(self):
        messages = [
            "run started",
            "run complete",
            "page read",
            "page empty",
            "fetch failed",
            "wall suspected",
        ]
        for entry_id in range(400):
            logged_at = at(
                self.pick([0, 0, 0, 1, 5]),
                seconds=self.pick([0, 120]),
                microseconds=self.pick([0, 1]),
            )
            fields = {
                "execution_id": f"{self.random.randrange(4, 30):08}",
                "time": self.pick(
                    [logged_at.isoformat().replace("+00:00", "Z")] * 15
                    + ["2025-02-30T00:00:00Z"]
                ),
                "message": self.pick(messages),
                "severity": self.pick(["INFO", "WARNING", "ERROR"]),
                "source": self.pick(SOURCES),
                "page": self.pick([1, 1, 2]),
                **{
                    name: self.pick([None, 0, 5, 7])
                    for name in ("found", "new", "inserted")
                },
            }
            line = json.dumps(
                {
                    name: value
                    for name, value in fields.items()
                    if self.random.random() < 0.95
                }
            )
            line = self.pick([line] * 20 + [line[:-1], f"[{line}]", "plain text", ""])
            yield {"entry_id": entry_id, "landed_at": self.time(0, 5), "line": line}

    def item_labels(self):
        labels = [None, "MLB1051", "MLB9", "MLB9", "MLB1051", "MLB7"]
        for item_id, label in zip(ITEMS, labels, strict=True):
            yield {
                "item_id": item_id,
                "checked_category": label,
                "held_out": label == "MLB7",
            }

    def feed_categories(self):
        return [
            {"category": "MLB1051", "category_name": "Celulares"},
            {"category": "GERAL", "category_name": "Unused"},
        ]


def write_edge_case_tables(output_dir, seed) -> str:
    tables = EdgeCaseTables(seed)
    for name, schema in TABLES.items():
        rows = list(getattr(tables, name)())
        if "landed_at" in schema.names:
            rows += tables.random.choices(rows, k=len(rows) // 5)
        tables.random.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)
