"""Tests for selector repair and blocked-page marker detection, using synthetic layouts and login pages."""

from dataclasses import replace

from offerlake.collection.extraction import DEFAULT_SELECTORS, extract_cards
from offerlake.collection.page_classes import (
    BLOCKED_PAGE_MARKERS,
    classify_pages,
    inspect_pages,
)
from offerlake.collection.queries import SECOND_LAYOUT
from offerlake.monitoring import queries
from offerlake.monitoring.selector_repair import propose_selectors
from offerlake.monitoring.walls import detect_unmarked_walls
from offerlake.schemas import HISTORY, PAGES
from offerlake.sources.tables import read_table
from tests.builders import WALL_HTML, card, make_df, offer, page
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def test_proposed_selectors_recover_fields_for_known_and_unknown_items(spark):
    listings = [(f"MLB{n}", 1000.5 + n, 2000.25 + n, f"Loja {n}") for n in range(12)]
    history = make_df(
        spark, [offer(*row[:3], seller=row[3]) for row in listings[:8]], HISTORY
    )
    old_html = "".join(card(*row) for row in listings) + card("MLB1", 2001.25, None)
    new_html = old_html.replace("poly-component__seller", "shop").replace(
        "poly-price__current", "now"
    )
    pages = make_df(
        spark,
        [page(old_html), page(new_html, 2), page(None, 3), page(new_html, 2)],
        PAGES,
    )

    proposals = dict(
        collect_sorted_tuples(
            propose_selectors(pages, history), "field", "extended_selector"
        )
    )

    assert proposals.keys() == {"seller", "price_fraction", "price_cents"}
    cards = extract_cards(pages, replace(DEFAULT_SELECTORS, **proposals))
    assert_same_rows(
        cards.filter("page = 2").drop("page"), collect_rows(cards.filter("page = 1"))
    )
    assert propose_selectors(pages.filter("page = 1"), history).isEmpty()


def test_infers_second_layout_from_sample_tables(spark, data_root):
    proposals = collect_sorted_tuples(
        queries.propose_selectors(spark, str(data_root / "sf0.1")),
        "field",
        "extended_selector",
    )
    assert replace(DEFAULT_SELECTORS, **dict(proposals)) == DEFAULT_SELECTORS.accepting(
        SECOND_LAYOUT
    )


def test_distinguishes_blocked_pages_from_empty_pages_with_same_template(spark):
    def render_template(content):
        return f'<title>Shop</title><input name="search">{content}'

    bodies = [
        *(render_template(card(f"MLB{n}")) for n in range(5)),
        *[render_template("<p>No more offers</p>")] * 3,
        *(
            render_template(
                f"<p>Prove it is you</p><p>Ticket a{n}f</p><input name=user>"
            )
            for n in range(3)
        ),
        render_template(f"{WALL_HTML}<input name=user>"),
        None,
    ]
    redirected = page(
        render_template(""), 99, final_url="https://www.vitrine.example/gate?back=1"
    )
    pages = make_df(
        spark,
        [*(page(html, n) for n, html in enumerate(bodies)), redirected, redirected],
        PAGES,
    )
    assert collect_sorted_tuples(
        detect_unmarked_walls(pages),
        "proposed_marker",
        "pages",
        "marker_pages",
        "harmless_pages",
    ) == [
        ("/gate", 1, 1, 0),
        ("Prove it is you", 3, 3, 0),
    ]


def test_proposed_markers_reclassify_exactly_the_suspected_pages_as_blocked(
    spark, tables
):
    pages = read_table(spark, tables, "offer_pages")
    proposals = collect_rows(queries.detect_unmarked_walls(spark, tables))
    extended_markers = [
        *BLOCKED_PAGE_MARKERS,
        *(proposal["proposed_marker"] for proposal in proposals),
    ]
    blocked_before, blocked_after = (
        classify_pages(inspect_pages(pages, markers=markers))
        .filter("page_class = 'walled'")
        .count()
        for markers in (BLOCKED_PAGE_MARKERS, extended_markers)
    )
    assert blocked_after - blocked_before == sum(
        proposal["pages"] for proposal in proposals
    )
