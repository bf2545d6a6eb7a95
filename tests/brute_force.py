"""Unoptimized row-by-row reference implementations of the rules that cannot be expressed in SQL."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

import numpy as np

from offerlake.collection.extraction import Selectors
from offerlake.functions.text import WHITE_SPACE
from offerlake.schemas import LINE_ID, OFFER, PAGE_ID, required_names

# The marketplace's CSS classes and blocked-page markers are duplicated here to catch errors in the library's defaults.
SITE_SELECTORS = Selectors(
    card=".poly-card",
    title="a.poly-component__title",
    price_fraction=".poly-price__current .andes-money-amount__fraction",
    price_cents=".poly-price__current .andes-money-amount__cents",
    previous_fraction=".andes-money-amount--previous .andes-money-amount__fraction",
    previous_cents=".andes-money-amount--previous .andes-money-amount__cents",
    seller=".poly-component__seller",
    image="img.poly-component__picture",
    highlight=".poly-component__highlight",
    countdown=".poly-highlight-countdown__text",
)
WALL_MARKERS = [
    "account-verification",
    "suspicious-traffic",
    "suspicious_traffic",
    "Para continuar, acesse sua conta",
]

run_order_key = itemgetter("run_ts", "execution_id")


def distinct(rows, key_cols):
    return sorted(
        {itemgetter(*key_cols)(row): row for row in rows}.values(),
        key=itemgetter(*key_cols),
    )


class HtmlTree(HTMLParser):
    """Parse a page into a flat list of elements, each with its ancestors and all descendant text."""

    def __init__(self, html):
        super().__init__()
        self.elements = []
        self.open = []
        self.pending = ""
        self.feed(html)
        self.close()
        self.end_text()

    def end_text(self):
        text, self.pending = self.pending.strip(WHITE_SPACE), ""
        for element in self.open:
            element["texts"] += [text] if text else []

    def handle_data(self, data):
        if not (self.open and self.open[-1]["tag"] in ("script", "style")):
            self.pending += data

    def handle_comment(self, data):
        self.end_text()

    def handle_starttag(self, tag, attrs):
        self.end_text()
        element = {
            "tag": tag,
            "attrs": {k: v or "" for k, v in reversed(attrs)},
            "above": self.open[:],
            "texts": [],
        }
        self.elements.append(element)
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.end_text()
        depths = [
            depth for depth, element in enumerate(self.open) if element["tag"] == tag
        ]
        if depths:
            del self.open[depths[-1] :]


def matches(element, selector):
    def matches_step(candidate, step):
        tag, *classes = step.split(".")
        return tag in ("", candidate["tag"]) and set(classes) <= set(
            candidate["attrs"].get("class", "").split()
        )

    def matches_path(steps):
        ancestors = iter(element["above"])
        return matches_step(element, steps[-1]) and all(
            any(matches_step(ancestor, step) for ancestor in ancestors)
            for step in steps[:-1]
        )

    return any(matches_path(path.split()) for path in selector.split(","))


def parse_cards(html, selectors=SITE_SELECTORS):
    elements = HtmlTree(html or "").elements
    cards = []
    descendants = defaultdict(list)
    for element in elements:
        for ancestor in element["above"]:
            descendants[id(ancestor)].append(element)
    for card in (element for element in elements if matches(element, selectors.card)):
        cards.append({"card_index": len(cards)})
        for name, (selector, attribute) in selectors.fields().items():
            match = next(
                (
                    element
                    for element in descendants[id(card)]
                    if matches(element, selector)
                ),
                None,
            )
            cards[-1][name] = match and (
                match["attrs"].get(attribute)
                if attribute
                else " ".join(match["texts"]) or None
            )
    return cards


def extracted_cards(pages, selectors=SITE_SELECTORS):
    return [
        page | card
        for page in distinct(pages, PAGE_ID)
        for card in parse_cards(page["html"], selectors)
    ]


def rounded_discount(price, original_price):
    return round(float(100 * (1 - Fraction(price) / Fraction(original_price))), 2)


def classify_pages(pages, offers, max_pages):
    """Return each distinct page with its `page_class`, `outcome`, `new_keys` and `collected` offers."""
    offers_by_page = defaultdict(list)
    for offer in sorted(offers, key=itemgetter("card_index")):
        offers_by_page[itemgetter(*PAGE_ID)(offer)].append(offer)
    seen_keys = defaultdict(set)
    last_kept_page = defaultdict(int)
    classified_pages = []
    for page in distinct(pages, PAGE_ID):
        run_id, source, page_number = itemgetter(*PAGE_ID)(page)
        fetch_ok = page["status"] in range(200, 300)
        page_offers = offers_by_page[run_id, source, page_number] if fetch_ok else []
        has_block_marker = any(
            marker in (page[field] or "")
            for marker in WALL_MARKERS
            for field in ("final_url", "html")
        )
        page_class = (
            "failed"
            if not fetch_ok
            else "ok" if page_offers else "walled" if has_block_marker else "empty"
        )
        unseen_keys = {offer["dedupe_key"] for offer in page_offers} - seen_keys[run_id]
        if not 1 <= page_number <= max_pages:
            outcome = "out_of_range"
        elif page_number != last_kept_page[run_id, source] + 1:
            outcome = "after_stop"
        else:
            outcome = (
                "kept" if unseen_keys else "nothing_new" if page_offers else page_class
            )
        new_keys = unseen_keys if outcome == "kept" else set()
        seen_keys[run_id] |= new_keys
        last_kept_page[run_id, source] += bool(new_keys)
        result = {
            "page_class": page_class,
            "offers": len(page_offers),
            "outcome": outcome,
            "new_keys": len(new_keys),
        }
        classified_pages.append(
            page
            | result
            | {
                "collected": [
                    offer for offer in page_offers if offer["dedupe_key"] in new_keys
                ]
            }
        )
    return classified_pages


def extract_promotions(classified_pages):
    offers = (offer for page in classified_pages for offer in page["collected"])
    return [
        offer | {"line_no": offer["card_index"]}
        for offer in offers
        if offer["discount_percent"] is not None
    ]


def summarize_runs(classified_pages, history):
    existing_keys = {row["dedupe_key"] for row in history}
    summaries = []
    for (_, run_id), group in groupby(
        sorted(classified_pages, key=run_order_key), key=run_order_key
    ):
        pages = list(group)
        collected_count = sum(len(page["collected"]) for page in pages)
        keys = [offer["dedupe_key"] for offer in extract_promotions(pages)]
        summaries.append(
            {
                "execution_id": run_id,
                "collected": collected_count,
                "promotions": len(keys),
                "filtered_out": collected_count - len(keys),
                "inserted": (
                    sum(key not in existing_keys for key in keys) if keys else None
                ),
                "duplicates": (
                    sum(key in existing_keys for key in keys) if keys else None
                ),
                "persisted": bool(keys),
                "walled": any(page["outcome"] == "walled" for page in pages),
            }
        )
        existing_keys.update(keys)
    return summaries


def deduplicate_batch(batch):
    """Return the latest row for each run and dedupe key, in run order."""
    sorted_rows = sorted(batch, key=lambda row: (row["collected_at"], -row["line_no"]))
    return sorted(
        distinct(sorted_rows, ["execution_id", "dedupe_key"]), key=run_order_key
    )


def _with_insert_timestamps(row):
    return row | {"inserted_at": row["run_ts"], "last_seen_at": row["run_ts"]}


def merge_batch(history, batch):
    table = {row["dedupe_key"]: row for row in history}
    updates_by_key = defaultdict(list)
    for row in deduplicate_batch(batch):
        updates_by_key[row["dedupe_key"]].append(_with_insert_timestamps(row))
    for key, updates in updates_by_key.items():
        existing = [table[key]] if key in table else []
        earliest = min(existing + updates, key=itemgetter("inserted_at"))
        latest = max(existing + updates[::-1], key=itemgetter("last_seen_at"))
        table[key] = earliest | {
            name: latest[name] for name in ("last_seen_at", "promotion_type")
        }
    return list(table.values())


def merge_batch_within_window(history, batch, window=timedelta(days=7)):
    versions_by_key = defaultdict(
        list, {row["dedupe_key"]: [row | {"version": 1}] for row in history}
    )
    for row in deduplicate_batch(batch):
        versions = versions_by_key[row["dedupe_key"]]
        if not versions or versions[-1]["collected_at"] < row["run_ts"] - window:
            versions.append(
                _with_insert_timestamps(row) | {"version": len(versions) + 1}
            )
        elif row["run_ts"] > versions[-1]["last_seen_at"]:
            versions[-1] |= {
                "last_seen_at": row["run_ts"],
                "promotion_type": row["promotion_type"],
            }
    return [row for versions in versions_by_key.values() for row in versions]


def change_feed(history, batch):
    state = {
        row["dedupe_key"]: (row["last_seen_at"], row["promotion_type"])
        for row in history
    }
    changes = []
    for row in deduplicate_batch(batch):
        (seen_at, old_badge), new_badge = (
            state.get(row["dedupe_key"], (None, None)),
            row["promotion_type"],
        )
        if seen_at and row["run_ts"] <= seen_at:
            action = "stale"
        else:
            action = (
                "insert"
                if seen_at is None
                else "seen" if old_badge == new_badge else "badge_change"
            )
            state[row["dedupe_key"]] = (row["run_ts"], new_badge)
        changes.append(
            row
            | {
                "action": action,
                "previous_seen_at": seen_at,
                "old_badge": old_badge,
                "new_badge": new_badge,
            }
        )
    return changes


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def _reject_json_constant(name):
    raise ValueError(name)


def _parse_offer(fields):
    offer = {
        name: None if fields.get(name) is None else str(fields[name])
        for name in OFFER.names
    }
    for name in ("price", "original_price"):
        if offer[name] is not None:
            if not re.fullmatch(r"[0-9]{1,16}(\.[0-9]{1,2})?", offer[name]):
                raise ValueError(name)
            offer[name] = Decimal(offer[name])
    if offer["discount_percent"] is not None:
        if not isinstance(fields["discount_percent"], RawJsonNumber):
            raise ValueError("discount_percent")
        offer["discount_percent"] = float(offer["discount_percent"])
    offer["collected_at"] = datetime.fromisoformat(offer["collected_at"])
    if offer["collected_at"].tzinfo is None:
        raise ValueError("collected_at")
    return offer


def validate_line(line):
    """Parse a JSON line and return its offer fields, with any validation error in `problem`."""
    null_offer = dict.fromkeys(OFFER.names)
    try:
        fields = json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return null_offer | {"problem": "malformed"}
    if any(fields.get(name) is None for name in required_names(OFFER)):
        return null_offer | {"problem": "missing_field"}
    try:
        return _parse_offer(fields) | {"problem": None}
    except ValueError:
        return null_offer | {"problem": "bad_value"}


def validate_lines(lines):
    rows = [row for row in distinct(lines, LINE_ID) if row["line"].strip(WHITE_SPACE)]
    return [
        row | {"batch_id": row["execution_id"]} | validate_line(row["line"])
        for row in rows
    ]


def pagerank(weights, damping=0.85):
    """Solve directly for the random walk's stationary distribution, given edge weights keyed by (source, target)."""
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))
