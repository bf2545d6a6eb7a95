"""Test data builders. All items, sellers, URLs and markup are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offerlake.schemas import OFFER
from tests.brute_force import rounded_discount

START = datetime(2025, 3, 1, tzinfo=UTC)
SOURCE = "https://www.vitrine.example/ofertas?category=MLB1051"
WALL_HTML = "<main>Para continuar, acesse sua conta</main>"


def at(hours=0, **timedelta_kwargs) -> datetime:
    return START + timedelta(hours=hours, **timedelta_kwargs)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def write_parquet(path, rows, schema) -> str:
    """Write rows to a single Parquet file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path.parent)


def run(name="r1", hours=0) -> dict:
    return {
        "execution_id": name,
        "run_ts": at(hours),
        "landed_at": at(hours),
        "collected_at": at(hours),
    }


def offer(
    item="MLB1", price=100, original=200, name="r1", hours=0, **overrides
) -> dict:
    """Build a row with all columns of the sighting, staged offer and price history schemas."""
    price, original = money(price), money(original)
    return {
        **run(name, hours),
        **{"source_index": 0, "page": 1, "card_index": 0, "line_no": 1},
        **{"inserted_at": at(hours), "last_seen_at": at(hours)},
        "marketplace": "mercado_livre",
        "item_id": item,
        "url": f"https://shop.example/p/{item}",
        "title": f"Item {item}",
        "price": price,
        "original_price": original,
        "discount_percent": (
            rounded_discount(price, original) if original and original > price else None
        ),
        "seller": "Loja",
        "image_url": None,
        "source": SOURCE,
        "currency": "BRL",
        "category": "MLB1051",
        "category_name": "Celulares e Telefones",
        "promotion_type": None,
        "dedupe_key": f"{overrides.get('marketplace', 'mercado_livre')}_{item}_{price}",
        **overrides,
    }


def json_line(row, **overrides) -> str:
    fields = {name: row[name] for name in OFFER.names} | {
        "collected_at": row["collected_at"].isoformat()
    }
    return json.dumps(fields | overrides, default=str)


def amount_html(value, wrapper_class) -> str:
    if value is None:
        return ""
    integer_part, cents = f"{money(value):,}".split(".")
    return (
        f'<div class="{wrapper_class}"><span class="andes-money-amount__fraction">{integer_part.replace(",", ".")}</span>'
        f'<span class="andes-money-amount__cents">{cents}</span></div>'
    )


def card(item="MLB1", price=100, original=200, seller="Loja", badge="") -> str:
    return (
        f'<div class="poly-card"><a class="poly-component__title" href="https://shop.example/p/{item}">Item {item}</a>'
        f'<span class="poly-component__seller">Por {seller}</span><b class="poly-component__highlight">{badge}</b>'
        f"{amount_html(original, 'andes-money-amount--previous')}{amount_html(price, 'poly-price__current')}</div>"
    )


def page(html, page_number=1, source_index=0, name="r1", hours=0, **overrides) -> dict:
    page_fields = {"source": SOURCE, "source_index": source_index, "page": page_number}
    return {
        **run(name, hours),
        **page_fields,
        "status": 200,
        "final_url": SOURCE,
        "html": html,
        **overrides,
    }
