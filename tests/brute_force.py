"""Pure Python reference implementations of the order-dependent logic, and a synthetic edge-case feed."""

import hashlib
import random
from datetime import timedelta
from itertools import groupby, pairwise

from shelftally.sources.schemas import SCHEMAS
from tests.support import at, poll


def make_edge_case_feed(seed: int, size: int = 400) -> list[dict]:
    """Generate polls in arrival order with a hot key, a same-timestamp burst, duplicates, late rows and nulls."""
    rng = random.Random(seed)
    current_time = at("2026-03-07 22:00")
    feed = []

    def random_value() -> int | None:
        return None if rng.random() < 0.05 else rng.randint(-2, 30)

    for seq in range(size):
        in_burst = size // 3 <= seq < size // 2
        current_time += timedelta(
            seconds=0 if in_burst else rng.choice([0, 1, 20, 70, 4000])
        )
        observed_at = current_time - timedelta(hours=rng.choice([0] * 12 + [1, 30]))
        product_id = rng.choice(["pinned"] * 6 + ["a", "b", f"rare{seq // 50}", None])
        row = poll(
            seq * 3,
            observed_at.isoformat(),
            random_value(),
            random_value(),
            product_id=product_id,
            name=f"name {seq}",
        )
        feed += [
            row | {"price": random_value(), "original_price": random_value()}
        ] * rng.choice([1] * 30 + [2, 25])
    return feed


def get_valid_polls(feed: list[dict]) -> list[dict]:
    """Return the polls with all required fields, deduplicated by ``seq`` and sorted by event time."""
    required_fields = ("product_id", "total_sold", "stock_quantity")
    valid_by_seq = {
        row["seq"]: row
        for row in feed
        if all(row[name] is not None for name in required_fields)
    }
    return sorted(
        valid_by_seq.values(), key=lambda row: (row["observed_at"], row["seq"])
    )


def punctual_polls(feed: list[dict]) -> list[dict]:
    """Return the valid polls, excluding those that arrived after a newer poll of the same product."""
    polls = get_valid_polls(feed)

    def supersedes(other: dict, row: dict) -> bool:
        same_product = other["product_id"] == row["product_id"]
        return (
            same_product
            and other["seq"] < row["seq"]
            and other["observed_at"] > row["observed_at"]
        )

    return [row for row in polls if not any(supersedes(other, row) for other in polls)]


def build_daily_history(polls: list[dict]) -> list[dict]:
    """Aggregate time-ordered polls into one row per product and day."""
    rows = []
    for product_id in {row["product_id"] for row in polls}:
        product_polls = [row for row in polls if row["product_id"] == product_id]
        for day, pairs in groupby(
            pairwise(product_polls[:1] + product_polls),
            key=lambda pair: pair[1]["observed_at"].date(),
        ):
            pairs = list(pairs)
            latest = pairs[-1][1]
            stock_deltas = [
                b["stock_quantity"] - a["stock_quantity"]
                for a, b in pairs
                if a["observed_at"].date() == day
            ]
            rows.append(
                {
                    "product_id": product_id,
                    "date": day,
                    "total_sold": latest["total_sold"],
                    "sold_in_date": sum(
                        max(b["total_sold"] - a["total_sold"], 0) for a, b in pairs
                    ),
                    "stock_quantity": latest["stock_quantity"],
                    "stock_increased": sum(
                        delta for delta in stock_deltas if delta > 0
                    ),
                    "stock_decreased": -sum(
                        delta for delta in stock_deltas if delta < 0
                    ),
                    "price": latest["price"],
                    "original_price": latest["original_price"],
                }
            )
    return rows


def build_new_documents(polls: list[dict]) -> list[dict]:
    """Build the product documents that time-ordered polls would insert into an empty store."""
    schema = SCHEMAS["product_documents"]
    daily_rows = build_daily_history(polls)
    documents = []
    for product_id, latest in {row["product_id"]: row for row in polls}.items():
        product_days = [
            day | {"date": day["date"].isoformat()}
            for day in daily_rows
            if day["product_id"] == product_id
        ]
        document = {name: latest.get(name) for name in schema.names}
        document.update(
            mongo_id=hashlib.md5(product_id.encode()).hexdigest()[:24], id=product_id
        )
        document.update(
            date=product_days[-1]["date"], last_observed_at=latest["observed_at"]
        )
        for history_column in ("sales_history", "stock_history", "price_history"):
            fields = schema[history_column].dataType.elementType.names
            document[history_column] = [
                {name: day[name] for name in fields} for day in product_days
            ]
        documents.append(document)
    return documents
