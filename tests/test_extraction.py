"""Tests for extracting cards from HTML. All markup is synthetic, and much of it is deliberately malformed."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.collection.extraction import DEFAULT_SELECTORS, Selectors, extract_cards
from offerlake.collection.normalization import normalize_offers, quarantine_cards
from offerlake.collection.page_classes import classify_pages, inspect_pages
from offerlake.collection.reextraction import reextract_changed_pages
from offerlake.plans.collect import default_categories
from offerlake.schemas import PAGES
from offerlake.sources.editions import current_edition
from offerlake.sources.pages import scan_pages
from tests import brute_force
from tests.builders import (
    SOURCE,
    amount_html,
    card,
    make_df,
    write_parquet,
    money,
    page,
)
from tests.compare import assert_same_rows, collect_sorted_tuples

CARD = '<div class="poly-card">'
TITLE = '<a class="poly-component__title" href="/p/MLB1">'


def make_pages_df(spark, *bodies):
    return make_df(
        spark,
        [page(html, page_number) for page_number, html in enumerate(bodies, start=1)],
        PAGES,
    )


def test_normalizes_valid_cards_and_drops_incomplete_card(spark):
    html = (
        card("MLB111111", 999.90, 1299.90, seller="Loja Oficial")
        + card("MLB-2222222", 150, 300)
        + card("MLB333333", 50, None)
        + f"{CARD}{amount_html(10, 'poly-price__current')}</div>"
    )
    offers_df = normalize_offers(
        extract_cards(make_pages_df(spark, html)), default_categories(spark)
    )
    assert collect_sorted_tuples(
        offers_df,
        "card_index",
        "dedupe_key",
        "discount_percent",
        "seller",
        "category_name",
    ) == [
        (
            0,
            "mercado_livre_MLB111111_999.90",
            23.08,
            "Loja Oficial",
            "Celulares e Telefones",
        ),
        (1, "mercado_livre_MLB-2222222_150.00", 50.0, "Loja", "Celulares e Telefones"),
        (2, "mercado_livre_MLB333333_50.00", None, "Loja", "Celulares e Telefones"),
    ]


def test_handles_malformed_html(spark):
    cases = {
        f"{CARD}{TITLE} A&amp;B&nbsp;<b>x</b><!-- <i>no</i> -->y<br>z</a></div>": [
            "A&B x y z"
        ],
        f"<script>'{CARD}'</script><style>{CARD}</style><!-- {CARD} -->": [],
        f"{CARD}{TITLE}a<script>b</script>c": ["a c"],
        f"{CARD}{TITLE}unclosed</div>outside{CARD}{TITLE}next": ["unclosed", "next"],
        f"{CARD}{TITLE}1 < 2</span> stray</a>": ["1 < 2 stray"],
        f'{CARD}{TITLE}cut<span class="andes': ["cut"],
        f"{CARD}{TITLE}cut<!-- never closed {CARD}": ["cut"],
        f"<DIV title='a > b' CLASS='x\n poly-card'>{TITLE}upper</A></div>": ["upper"],
        f'<div class="poly-card--grid">{TITLE}no card</a></div>': [],
        f"{CARD}{CARD}{TITLE}inner</a></div></div>": ["inner", "inner"],
        f"{CARD}{TITLE} </a>{TITLE}second</a></div>": [None],
        f"{CARD}{'<b>' * 5000}{TITLE}deep": ["deep"],
        f"{'<p>filler</p>' * 20_000}{CARD}{TITLE}at the very end": ["at the very end"],
        f"{CARD}{TITLE}a&#{'9' * 5000};b</a></div>{CARD}{TITLE}&#{'0' * 5000}65;": [
            "a\ufffdb",
            "A",
        ],
        f"<p title='&#{'9' * 5000}'>{CARD}{TITLE}&#xD800;&#x{'F' * 5000};": [
            "\ufffd\ufffd"
        ],
        "": [],
        None: [],
    }
    actual = collect_sorted_tuples(
        extract_cards(make_pages_df(spark, *cases)), "page", "card_index", "title"
    )
    assert actual == [
        (n, i, title)
        for n, titles in enumerate(cases.values(), 1)
        for i, title in enumerate(titles)
    ]


def test_invalid_utf8_does_not_drop_card(spark):
    pages_df = make_pages_df(spark, card(seller="?")).withColumn(
        "html", F.expr("replace(html, '?', string(X'FF'))")
    )
    assert collect_sorted_tuples(extract_cards(pages_df), "seller") == [("Por \ufffd",)]


def test_preserves_url_parameters_resembling_html_entities(spark):
    link = TITLE.replace(
        "MLB1", "MLB1?a=1&region=SP&timestamp=5&copy=2&amp;b=&eacute;&#65;&reg"
    )
    urls = collect_sorted_tuples(
        extract_cards(make_pages_df(spark, CARD + link)), "url"
    )
    assert urls == [("/p/MLB1?a=1&region=SP&timestamp=5&copy=2&b=éA®",)]


FRAGMENTS = [
    *(
        CARD,
        CARD,
        TITLE,
        "<a class=poly-component__title href=''>",
        '<span class="poly-component__seller x">',
    ),
    *(
        '<p class="poly-price__current">',
        '<s class="andes-money-amount--previous">',
        "<i/>",
        "<br>",
        "<!-- c -->",
    ),
    *(
        '<span class="andes-money-amount__fraction">',
        '<img class="poly-component__picture" src="a&amp;b" data-src>',
    ),
    *(
        "</div>",
        "</span>",
        "</a>",
        "</s>",
        "</P>",
        "12",
        " x&eacute; ",
        "\xa0",
        "<script>a<b></script>",
    ),
]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=15, max_size=40).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_matches_standard_parser_on_random_malformed_html(spark, bodies):
    pages = [page(html, page_number) for page_number, html in enumerate(bodies)]
    assert_same_rows(
        extract_cards(make_df(spark, pages, PAGES)), brute_force.extracted_cards(pages)
    )


def test_selectors_are_configurable(spark):
    pages_df = make_pages_df(
        spark,
        '<li class="deal"><h2><a href="/x">Fone</a></h2><a href="/y">Other</a></li>',
    )
    cards_df = extract_cards(pages_df, Selectors(card="li.deal", title="h3 a, h2 a"))
    assert collect_sorted_tuples(cards_df, "title", "url") == [("Fone", "/x")]
    with pytest.raises(ValueError, match="only tags"):
        extract_cards(pages_df, Selectors(title="h2 > a"))


def test_renamed_css_class_is_matched_as_whole_token():
    extended = Selectors(seller=".old .old-too").accepting({"old": "new"})
    assert extended == Selectors(seller=".old .old-too, .new .old-too")


def test_reextraction_writes_recovered_offers(spark, tmp_path):
    classes = {"MLB1": "poly-price__current", "MLB2": "now", "MLB3": "n&#111;w"}
    pages_df = make_pages_df(
        spark,
        *(
            card(item).replace("poly-price__current", name)
            for item, name in classes.items()
        ),
    )
    new_selectors = DEFAULT_SELECTORS.accepting({"poly-price__current": "now"})
    changed_df = reextract_changed_pages(
        pages_df,
        default_categories(spark),
        DEFAULT_SELECTORS,
        new_selectors,
        str(tmp_path),
    )
    assert collect_sorted_tuples(changed_df, "page", "old_offers", "new_offers") == [
        (2, 0, 1),
        (3, 0, 1),
    ]
    written_df = spark.read.parquet(current_edition(spark, str(tmp_path)))
    assert collect_sorted_tuples(written_df, "item_id", "price") == [
        ("MLB2", money(100)),
        ("MLB3", money(100)),
    ]


def test_block_page_markers_are_configurable(spark):
    classified_df = classify_pages(
        inspect_pages(
            make_pages_df(spark, "log in", "account-verification"), markers=["log in"]
        )
    )
    assert collect_sorted_tuples(classified_df, "page", "page_class") == [
        (1, "walled"),
        (2, "empty"),
    ]


def test_marketplace_and_currency_are_configurable(spark):
    offers_df = normalize_offers(
        extract_cards(make_pages_df(spark, card())),
        default_categories(spark),
        "outra",
        "ARS",
    )
    assert collect_sorted_tuples(offers_df, "dedupe_key", "currency") == [
        ("outra_MLB1_100.00", "ARS")
    ]


def test_rejects_collected_at_without_time_zone(spark, tmp_path):
    pages_df = make_pages_df(spark, card()).withColumn(
        "collected_at", F.col("collected_at").cast("timestamp_ntz")
    )
    with pytest.raises(ValueError, match="with a zone"):
        normalize_offers(extract_cards(pages_df), default_categories(spark))
    pages_df.write.parquet(str(tmp_path / "pages"))
    with pytest.raises(ValueError, match="with a zone"):
        scan_pages(spark, str(tmp_path / "pages"))


def test_quarantine_is_idempotent(spark, tmp_path):
    cards_df = extract_cards(make_pages_df(spark, card() + card(price=None)))
    for _ in range(2):
        rejected_df = quarantine_cards(cards_df, str(tmp_path))
    assert collect_sorted_tuples(rejected_df, "card_index", "reason") == [
        (1, "no_price")
    ]
    valid_df = spark.read.parquet(
        f"{current_edition(spark, str(tmp_path))}/store=valid"
    )
    assert collect_sorted_tuples(valid_df, "card_index") == [(0,)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "card_index") == [
        (0,),
        (1,),
    ]


def test_scan_falls_back_to_default_sources_and_max_pages(spark, tmp_path):
    path = write_parquet(
        tmp_path / "pages.parquet",
        [page("", 5), page("", 6), page("", 1, source=f"{SOURCE}&x")],
        PAGES,
    )
    assert collect_sorted_tuples(
        scan_pages(spark, path, sources=[], max_pages=0), "page"
    ) == [(5,)]
    assert collect_sorted_tuples(
        scan_pages(spark, path, [f"{SOURCE}&x"], 1), "page"
    ) == [(1,)]
