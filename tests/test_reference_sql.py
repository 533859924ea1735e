"""Spark jobs against their DuckDB reference SQL, on generated and odd tables."""

import pytest

from veracity.plans import (exploration, landing, preparation, reporting, review_sql,
                            text_features)

from .compare import assert_same

CASES = [
    (exploration.fake_and_positive_by_category, review_sql.FAKE_AND_POSITIVE_BY_CATEGORY, ()),
    (preparation.validate_reviews, review_sql.VALIDATED_REVIEWS, ()),
    # Rows tied on every ordering column may keep the images of either copy.
    (preparation.dedupe_reviews, review_sql.CLEAN_REVIEWS, ("images",)),
    (preparation.parse_price, review_sql.PARSED_PRICES, ()),
    (preparation.dedupe_products, review_sql.CLEAN_PRODUCTS, ("categories",)),
    (preparation.label_fake, review_sql.FAKE_LABELS, ()),
    (preparation.sentiment_training_rows, review_sql.SENTIMENT_TRAINING_ROWS, ()),
    (preparation.enrich_reviews, review_sql.ENRICHED_REVIEWS, ()),
    (preparation.orphan_reviews, review_sql.ORPHAN_REVIEWS, ()),
    (preparation.train_test_split, review_sql.TRAIN_TEST_SPLIT, ()),
    (exploration.segment_summary, review_sql.SEGMENT_SUMMARY, ()),
    (exploration.rating_distribution, review_sql.RATING_DISTRIBUTION, ()),
    (exploration.top_products, review_sql.TOP_PRODUCTS, ()),
    (exploration.monthly_review_trend, review_sql.MONTHLY_REVIEW_TREND, ()),
    (exploration.verified_vs_unverified, review_sql.VERIFIED_VS_UNVERIFIED, ()),
    (exploration.helpful_votes_by_rating, review_sql.HELPFUL_VOTES_BY_RATING, ()),
    (preparation.label_sentiment, review_sql.LABEL_SENTIMENT, ()),
    (preparation.fill_review_defaults, review_sql.FILLED_REVIEW_DEFAULTS, ()),
    (preparation.clean_review_text, review_sql.CLEAN_REVIEW_TEXT, ()),
    (preparation.flatten_products, review_sql.FLATTENED_PRODUCTS, ()),
    (preparation.impute_price, review_sql.IMPUTED_PRICES, ()),
    (exploration.review_length_by_label, review_sql.REVIEW_LENGTH_BY_LABEL, ()),
    (exploration.class_balance, review_sql.CLASS_BALANCE, ()),
    (exploration.reviewer_activity, review_sql.REVIEWER_ACTIVITY, ()),
    (exploration.product_review_rollup, review_sql.PRODUCT_REVIEW_ROLLUP, ()),
    (exploration.fake_rate_by_category_month, review_sql.FAKE_RATE_BY_CATEGORY_MONTH, ()),
    (exploration.price_band_summary, review_sql.PRICE_BAND_SUMMARY, ()),
    (exploration.store_summary, review_sql.STORE_SUMMARY, ()),
    (exploration.numeric_summary, review_sql.NUMERIC_SUMMARY, ()),
    (exploration.profile_columns, review_sql.PROFILE_COLUMNS, ()),
    (text_features.tokenize_reviews, review_sql.TOKENIZED_REVIEWS, ()),
    (text_features.term_frequencies, review_sql.TERM_FREQUENCIES, ()),
    (text_features.tfidf_weights, review_sql.TFIDF_WEIGHTS, ()),
    (text_features.top_terms_by_class, review_sql.TOP_TERMS_BY_CLASS, ()),
    (reporting.correlation_matrix, review_sql.CORRELATION_MATRIX, ()),
    (exploration.duplicate_text_reviews, review_sql.DUPLICATE_TEXT_REVIEWS, ()),
    (exploration.reviewer_burst_days, review_sql.REVIEWER_BURST_DAYS, ()),
    (preparation.read_reviews, review_sql.READ_REVIEW_LINES, ()),
    (landing.ingest_review_lines, review_sql.INGESTED_REVIEW_LINES, ()),
    (landing.reject_summary, review_sql.REJECT_SUMMARY, ()),
    (preparation.read_products, review_sql.READ_PRODUCT_LINES, ()),
    (landing.ingest_product_lines, review_sql.INGESTED_PRODUCT_LINES, ()),
    (landing.land_clean_reviews, review_sql.LANDED_CLEAN_REVIEWS, ("images",)),
    (landing.land_clean_products, review_sql.LANDED_CLEAN_PRODUCTS, ("categories",)),
    (landing.build_labelled_reviews, review_sql.LABELLED_REVIEWS, ()),
    (landing.upsert_review_lines, review_sql.UPSERTED_REVIEWS, ()),
    (landing.upsert_product_lines, review_sql.UPSERTED_PRODUCTS, ("categories",)),
    (reporting.select_features, review_sql.SELECTED_FEATURES, ()),
    (exploration.product_review_bursts, review_sql.PRODUCT_REVIEW_BURSTS, ()),
    (text_features.remove_stop_words, review_sql.REMOVED_STOP_WORDS, ()),
    (preparation.structured_features, review_sql.STRUCTURED_FEATURES, ()),
    (exploration.product_rating_drift, review_sql.PRODUCT_RATING_DRIFT, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, ignore):
    tables_dir = f"{data_root.rstrip('/')}/{folder}"
    assert_same(job(spark, tables_dir), tables_dir, sql, ignore)
