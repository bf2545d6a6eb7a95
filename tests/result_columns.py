"""Expected output schema (column names, order and types) of every named query."""

OFFER = """
    marketplace string, item_id string, url string, title string, price decimal(18,2), original_price decimal(18,2),
    discount_percent double, seller string, image_url string, source string, currency string, category string,
    category_name string, promotion_type string, dedupe_key string, execution_id string, collected_at timestamp
""".strip()
HISTORY = f"{OFFER}, inserted_at timestamp, last_seen_at timestamp"

RESULT_COLUMNS = {
    "collect_and_persist": HISTORY,
    "collect_dry_run": """
        execution_id string, sample_no int, collected bigint, promotions bigint, filtered_out bigint, inserted bigint,
        duplicates bigint, persisted boolean, walled boolean, dedupe_key string, item_id string, title string,
        price decimal(18,2), original_price decimal(18,2), discount_percent double, seller string,
        category_name string, promotion_type string
    """,
    "collect_run_summary": """
        execution_id string, collected bigint, promotions bigint, filtered_out bigint, inserted bigint,
        duplicates bigint, persisted boolean, walled boolean
    """,
    "upsert_json_batches": HISTORY,
    "classify_pages": """
        execution_id string, source_index int, page int, source string, page_class string, offers bigint
    """,
    "clean_card_fields": """
        execution_id string, source_index int, page int, card_index int, item_id string, title string, seller string,
        image_url string, promotion_type string
    """,
    "cut_pagination": "execution_id string, source_index int, page int, outcome string, new_keys bigint",
    "dedupe_first_seen": """
        execution_id string, source_index int, page int, card_index int, run_ts timestamp, marketplace string,
        item_id string, url string, title string, price decimal(18,2), original_price decimal(18,2),
        discount_percent double, seller string, image_url string, source string, currency string, category string,
        category_name string, promotion_type string, dedupe_key string, collected_at timestamp
    """,
    "extract_cards": """
        execution_id string, source_index int, page int, card_index int, title string, url string,
        price_fraction string, price_cents string, previous_fraction string, previous_cents string, seller string,
        image_data_src string, image_src string, highlight string, countdown string
    """,
    "hidden_promotions": """
        execution_id string, dedupe_key string, item_id string, price decimal(18,2), source_index int, page int,
        card_index int, original_price decimal(18,2), hiding_source_index int, hiding_page int,
        discount_percent double
    """,
    "normalize_offers": """
        execution_id string, source_index int, page int, card_index int, run_ts timestamp, marketplace string,
        item_id string, url string, title string, price decimal(18,2), original_price decimal(18,2),
        discount_percent double, seller string, image_url string, source string, currency string, category string,
        category_name string, promotion_type string, dedupe_key string, collected_at timestamp
    """,
    "page_yield": "execution_id string, source_index int, page int, found bigint, new bigint",
    "parse_card_prices": """
        execution_id string, source_index int, page int, card_index int, price decimal(18,2),
        original_price decimal(18,2), is_promotion boolean, discount_percent double
    """,
    "quarantine_cards": """
        execution_id string, source_index int, page int, card_index int, reason string, source string, title string,
        url string, price_fraction string
    """,
    "reextract_changed_layout": """
        execution_id string, source_index int, page int, old_offers bigint, new_offers bigint, old_promotions bigint,
        new_promotions bigint, old_sellers bigint, new_sellers bigint
    """,
    "run_promotions": """
        execution_id string, source_index int, page int, card_index int, run_ts timestamp, marketplace string,
        item_id string, url string, title string, price decimal(18,2), original_price decimal(18,2),
        discount_percent double, seller string, image_url string, source string, currency string, category string,
        category_name string, promotion_type string, dedupe_key string, collected_at timestamp
    """,
    "sample_run": """
        execution_id string, source_index int, page int, card_index int, run_ts timestamp, marketplace string,
        item_id string, url string, title string, price decimal(18,2), original_price decimal(18,2),
        discount_percent double, seller string, image_url string, source string, currency string, category string,
        category_name string, promotion_type string, dedupe_key string, collected_at timestamp, sample_no int
    """,
    "scan_pages": """
        execution_id string, source_index int, page int, source string, run_ts timestamp, collected_at timestamp,
        status int, final_url string, html_bytes bigint
    """,
    "export_offers_json": f"{OFFER}, field_count int, price_json string",
    "load_offers_json": f"batch_id string, line_no int, problem string, {OFFER}",
    "archive_stale_history": f"{HISTORY}, store string",
    "audit_history": "dedupe_key string, rule string, item_id string, execution_id string",
    "backfill_history": HISTORY,
    "confirm_current_promotions": """
        item_id string, price decimal(18,2), last_seen_at timestamp, sighted_at timestamp,
        sighted_price decimal(18,2), verdict string
    """,
    "count_known_offers": "execution_id string, staged bigint, duplicates bigint, inserted bigint, new_keys bigint",
    "create_history_table": f"{HISTORY}, collected_date date",
    "current_promotions": HISTORY,
    "dedupe_latest": """
        execution_id string, line_no int, run_ts timestamp, marketplace string, item_id string, url string,
        title string, price decimal(18,2), original_price decimal(18,2), discount_percent double, seller string,
        image_url string, source string, currency string, category string, category_name string,
        promotion_type string, dedupe_key string, collected_at timestamp
    """,
    "frozen_column_drift": """
        dedupe_key string, column_name string, stored_value string, latest_value string, seen_at timestamp
    """,
    "merge_change_feed": """
        execution_id string, dedupe_key string, run_ts timestamp, action string, previous_seen_at timestamp,
        old_badge string, new_badge string
    """,
    "merge_history": HISTORY,
    "merge_recent_window": f"{HISTORY}, version int",
    "refresh_current_promotions": """
        item_id string, change string, old_key string, new_key string, old_price decimal(18,2),
        new_price decimal(18,2), last_seen_at timestamp
    """,
    "category_report": """
        category_name string, promotions bigint, items bigint, mean_discount double, max_discount double
    """,
    "category_type_report": "category_name string, badge string, promotions bigint",
    "discount_cube": """
        level int, category_name string, badge string, day date, promotions bigint, items bigint, mean_discount double
    """,
    "live_deals_by_category": """
        category_name string, position int, item_id string, title string, url string, price decimal(18,2),
        discount_percent double, saving decimal(18,2), lowest_ever boolean
    """,
    "price_ranges": "item_id string, distinct_prices bigint, min_price decimal(18,2), max_price decimal(18,2)",
    "promotion_survival": "badge string, age_days int, at_risk bigint, ended bigint, censored bigint, survival double",
    "promotion_type_report": "badge string, promotions bigint, mean_discount double",
    "seller_concentration": """
        category_name string, offers bigint, sellers bigint, top_seller string, top_share double, concentration double
    """,
    "top_discounts": """
        position int, item_id string, title string, category_name string, original_price decimal(18,2),
        price decimal(18,2), discount_percent double, badge string
    """,
    "top_price_changes": """
        position int, item_id string, title string, category_name string, min_price decimal(18,2),
        max_price decimal(18,2), current_price decimal(18,2), spread_percent double
    """,
    "top_sellers": "position int, seller string, promotions bigint, mean_discount double",
    "validate_last_24h": """
        queried_at timestamp_ntz, row_count bigint, items bigint, runs bigint, sources bigint, discounted bigint,
        mean_discount double, first_collected timestamp_ntz, last_collected timestamp_ntz, passed boolean
    """,
    "category_price_index": "category string, day date, items bigint, matched bigint, link double, price_index double",
    "daily_price_bars": """
        item_id string, day date, observations bigint, open_price decimal(18,2), high_price decimal(18,2),
        low_price decimal(18,2), close_price decimal(18,2), days_since_seen int
    """,
    "price_outliers": """
        execution_id string, source_index int, page int, card_index int, item_id string, price decimal(18,2),
        median_price double, direction string
    """,
    "price_spells": """
        item_id string, spell_no bigint, price decimal(18,2), valid_from timestamp, valid_to timestamp,
        last_seen_at timestamp, observations bigint, previous_price decimal(18,2), change_percent double
    """,
    "raise_then_discount": """
        item_id string, promoted_at timestamp, raised_at timestamp, base_price decimal(18,2),
        raised_price decimal(18,2), promo_price decimal(18,2), claimed_original decimal(18,2)
    """,
    "repeat_price_index": "category string, day date, items bigint, price_index double",
    "returning_prices": """
        item_id string, price decimal(18,2), returns bigint, last_return_at timestamp, longest_absence_hours bigint
    """,
    "rival_prices": """
        item_id string, seller string, collected_at timestamp, price decimal(18,2), rival_price decimal(18,2),
        rival_seller string, undercut boolean
    """,
    "seller_takeover_rank": "seller string, wins bigint, losses bigint, score double",
    "staged_price_as_of": """
        execution_id string, line_no int, item_id string, collected_at timestamp, price decimal(18,2),
        observed_at timestamp, observed_price decimal(18,2), difference decimal(18,2)
    """,
    "verify_discounts": """
        execution_id string, source_index int, page int, card_index int, item_id string, price decimal(18,2),
        original_price decimal(18,2), prior_low decimal(18,2), prior_high decimal(18,2), original_was_asked boolean,
        beats_prior_low boolean, real_discount_percent double
    """,
    "cross_category_items": "item_id string, categories bigint, visits bigint, main_category string, main_share double",
    "feed_overlap": """
        source_a string, source_b string, items_a bigint, items_b bigint, shared_items bigint, overlap double
    """,
    "feed_turnover": """
        source string, collected_at timestamp, previous_at timestamp, items bigint, entered bigint, departed bigint,
        cheaper bigint, dearer bigint, unchanged bigint
    """,
    "page_depth_value": "category string, max_pages int, pages bigint, promotions bigint, coverage double",
    "select_feeds": "pick_no int, source string, added_items bigint, covered_items bigint, coverage double",
    "union_feeds": f"feed_index int, {OFFER}, run_ts timestamp, shadowed boolean",
    "detect_unmarked_walls": """
        wall_id string, evidence string, example_text string, pages bigint, runs bigint, sources bigint,
        first_seen_at timestamp, last_seen_at timestamp, proposed_marker string, marker_pages bigint,
        harmless_pages bigint
    """,
    "propose_selectors": """
        field string, proposed_selector string, extended_selector string, recovered_cards bigint,
        confirmed_cards bigint, overlapping_cards bigint, first_seen_at timestamp, last_seen_at timestamp
    """,
    "reconcile_run_counts": "execution_id string, logged_inserted bigint, stored_rows bigint, verdict string",
    "retry_policy_audit": """
        execution_id string, source_index int, page int, attempt int, rule string, started_at timestamp
    """,
    "retry_value": """
        attempt int, fetches bigint, pages_won bigint, fetch_seconds double, success_rate double,
        seconds_per_page double
    """,
    "run_log_trace": """
        execution_id string, first_at timestamp, last_at timestamp, entries bigint, pages_read bigint, found bigint,
        new bigint, warnings bigint, errors bigint, walled boolean, completed boolean
    """,
    "selector_drift": """
        day date, field string, cards bigint, filled bigint, fill_rate double, baseline double, alert boolean
    """,
    "source_freshness": """
        source string, hours_tried bigint, hours_read bigint, longest_gap_hours bigint, last_read_at timestamp,
        age_hours bigint
    """,
    "source_outages": """
        source string, outage_no bigint, started_at timestamp, last_bad_at timestamp, failed bigint, walled bigint,
        recovered_at timestamp
    """,
    "triage_fetch_failures": """
        execution_id string, source_index int, page int, attempt int, source string, status int, failure_class string,
        recovered boolean, refetch boolean
    """,
    "scheduled_ingest_stream": HISTORY,
    "stream_badge_sessions": """
        item_id string, promotion_type string, started_at timestamp, last_seen_at timestamp, sightings bigint,
        lowest_price decimal(18,2)
    """,
    "stream_current_prices": """
        item_id string, price decimal(18,2), original_price decimal(18,2), seller string, promotion_type string,
        on_promotion boolean, first_seen_at timestamp, last_seen_at timestamp, lowest_price decimal(18,2)
    """,
    "stream_hourly_category_stats": """
        category string, hour_start timestamp, sightings bigint, promotions bigint, badged bigint,
        lowest_price decimal(18,2), mean_discount double
    """,
    "stream_new_offers": """
        dedupe_key string, item_id string, price decimal(18,2), title string, url string, discount_percent double,
        execution_id string
    """,
    "stream_record_lows": """
        item_id string, collected_at timestamp, price decimal(18,2), previous_low decimal(18,2), saving decimal(18,2)
    """,
    "stream_rolling_validation": """
        window_start timestamp, window_end timestamp, row_count bigint, runs bigint, discounted bigint,
        passed boolean, mean_discount double
    """,
    "stream_run_deadlines": "execution_id string, started_at timestamp, completed_at timestamp, state string",
    "match_listings_to_catalogue": "listing_id string, catalogue_id string, similarity double, price_gap decimal(18,2)",
    "product_groups": "item_id string, group_id string, group_size bigint, group_lowest_price decimal(18,2)",
    "approx_discount_quantiles": """
        category_name string, promotions bigint, p10 double, p50 double, p90 double, p99 double
    """,
    "approx_frequent_items": "dimension string, value string, estimated_rows bigint",
    "approx_item_reach": "category string, day date, items_day bigint, items_week bigint",
    "approx_known_keys": "dedupe_key string, maybe_known boolean",
    "classify_item_category": "item_id string, feed_category string, predicted_category string, confidence double",
    "estimate_fair_price": "item_id string, category string, price decimal(18,2), fair_price double",
    "predict_price_drop": "item_id string, last_price decimal(18,2), drop_probability double",
    "segment_sellers": "seller string, mean_discount double, badge_share double, prices_per_item double, segment int",
}
