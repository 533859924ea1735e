"""Reference SQL (DuckDB dialect) stating what several review jobs return.

Each constant computes the same rows as the job of the same name from the raw
tables registered as views (reviews, products, ...). Tests run them in DuckDB
and compare with the Spark jobs. Shared steps are SQL fragments composed
into each statement.
"""

# Reviews with the first reason they are unusable.
VALIDATED_REVIEWS = """
SELECT *,
  CASE
    WHEN user_id IS NULL OR asin IS NULL OR parent_asin IS NULL
         OR regexp_full_match(parent_asin, '\\s*') THEN 'missing_key'
    WHEN rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
    WHEN helpful_vote < 0 THEN 'negative_votes'
    WHEN "timestamp" < 946684800000 OR "timestamp" >= 1893456000000 THEN 'bad_timestamp'
  END AS reject_reason
FROM reviews
"""

# Valid reviews, one row per (user_id, asin, timestamp).
_CLEAN = f"""
clean AS (
  SELECT user_id, parent_asin, asin, "timestamp", rating, helpful_vote, verified_purchase,
         title, text, images
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, asin, "timestamp"
      ORDER BY helpful_vote DESC NULLS LAST,
               CASE WHEN verified_purchase THEN 0 WHEN NOT verified_purchase THEN 1 ELSE 2 END,
               text ASC NULLS LAST, title ASC NULLS LAST, parent_asin ASC NULLS LAST,
               rating ASC NULLS LAST) AS rn
    FROM ({VALIDATED_REVIEWS}) WHERE reject_reason IS NULL)
  WHERE rn = 1)
"""

_PRICE = ("CASE WHEN regexp_full_match(regexp_replace(price, '[$,\\s]', '', 'g'), "
          "'[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(price, '[$,\\s]', '', 'g') "
          "AS DOUBLE) END")

# One row per product: priced first, lowest price, longest category path, ...
_CLEAN_PRODUCTS = f"""
clean_products AS (
  SELECT parent_asin, title, main_category, store, price, categories, details
  FROM (
    SELECT parent_asin, title, main_category, store, {_PRICE} AS price, categories, details,
           row_number() OVER (
             PARTITION BY parent_asin
             ORDER BY {_PRICE} ASC NULLS LAST, coalesce(len(categories), 0) DESC,
                      title ASC NULLS LAST, main_category ASC NULLS LAST,
                      store ASC NULLS LAST, details ASC NULLS LAST) AS rn
    FROM products)
  WHERE rn = 1)
"""

_LABELS = """
CAST(CASE WHEN helpful_vote = 0 AND verified_purchase = false THEN 1
          WHEN helpful_vote > 0 OR verified_purchase = true THEN 0 END AS INTEGER) AS is_fake,
CAST(CASE WHEN rating IN (4, 5) THEN 1 WHEN rating IN (1, 2) THEN 0 END AS INTEGER)
  AS sentiment_label
"""

_ENRICHED = f"""
enriched AS (
  SELECT c.*, p.price, p.title AS product_title, p.main_category, p.store, {_LABELS}
  FROM clean c LEFT JOIN clean_products p USING (parent_asin))
"""

CLEAN_REVIEWS = f"WITH {_CLEAN} SELECT * FROM clean"

PARSED_PRICES = f"SELECT parent_asin, price AS price_raw, {_PRICE} AS price FROM products"

CLEAN_PRODUCTS = f"WITH {_CLEAN_PRODUCTS} SELECT * FROM clean_products"

FAKE_LABELS = f"""
WITH {_CLEAN}, labelled AS (SELECT *, {_LABELS} FROM clean)
SELECT user_id, asin, "timestamp", is_fake FROM labelled
"""

SENTIMENT_TRAINING_ROWS = f"""
WITH {_CLEAN}, labelled AS (SELECT *, {_LABELS} FROM clean)
SELECT user_id, asin, "timestamp", rating, sentiment_label FROM labelled
WHERE sentiment_label IS NOT NULL
"""

ENRICHED_REVIEWS = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT user_id, asin, "timestamp", parent_asin, rating, helpful_vote, verified_purchase, text,
       price, product_title, main_category, store
FROM enriched
"""

ORPHAN_REVIEWS = f"""
WITH {_CLEAN}
SELECT user_id, asin, "timestamp", parent_asin FROM clean
WHERE parent_asin NOT IN (SELECT parent_asin FROM products WHERE parent_asin IS NOT NULL)
"""

TRAIN_TEST_SPLIT = f"""
WITH {_CLEAN}
SELECT user_id, asin, "timestamp",
       CAST(('0x' || substr(md5('split42:' || user_id || '|' || asin || '|'
                                || CAST("timestamp" AS VARCHAR)), 1, 8))::BIGINT % 100 < 80
            AS BOOLEAN) AS is_train
FROM clean
"""

SEGMENT_SUMMARY = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT coalesce(main_category, 'UNKNOWN') AS category, count(*) AS n_reviews,
       avg(rating) AS avg_rating, avg(helpful_vote) AS avg_helpful_vote,
       avg(price) AS avg_price, avg(is_fake) AS fake_rate, avg(sentiment_label) AS positive_rate
FROM enriched GROUP BY 1
"""

FAKE_AND_POSITIVE_BY_CATEGORY = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT coalesce(main_category, 'UNKNOWN') AS category, count(*) AS n_reviews,
       round(avg(is_fake), 6) AS fake_rate, round(avg(sentiment_label), 6) AS positive_rate
FROM enriched GROUP BY 1
ORDER BY fake_rate DESC NULLS LAST, category
"""

RATING_DISTRIBUTION = f"""
WITH {_CLEAN}
SELECT rating, count(*) AS n_reviews, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY rating
"""

MONTHLY_REVIEW_TREND = f"""
WITH {_CLEAN}, labelled AS (SELECT *, {_LABELS} FROM clean)
SELECT strftime(make_timestamp("timestamp" * 1000), '%Y-%m') AS month, count(*) AS n_reviews,
       avg(rating) AS avg_rating, avg(CAST(verified_purchase AS DOUBLE)) AS verified_share,
       avg(is_fake) AS fake_rate
FROM labelled GROUP BY 1
"""

VERIFIED_VS_UNVERIFIED = f"""
WITH {_CLEAN}, labelled AS (SELECT *, {_LABELS} FROM clean)
SELECT verified_purchase, count(*) AS n_reviews, avg(rating) AS avg_rating,
       avg(helpful_vote) AS avg_helpful_vote, avg(sentiment_label) AS positive_share
FROM labelled GROUP BY verified_purchase
"""

HELPFUL_VOTES_BY_RATING = f"""
WITH {_CLEAN}
SELECT rating, count(*) AS n_reviews, count(helpful_vote) AS n_known,
       avg(CAST(helpful_vote = 0 AS DOUBLE)) AS zero_share,
       avg(helpful_vote) AS avg_helpful_vote, max(helpful_vote) AS max_helpful_vote
FROM clean GROUP BY rating
"""

TOP_PRODUCTS = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS},
counts AS (SELECT parent_asin, count(*) AS n_reviews, avg(rating) AS avg_rating
           FROM clean GROUP BY parent_asin)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, parent_asin) AS INTEGER) AS rank,
       c.parent_asin, p.title AS product_title, n_reviews, avg_rating
FROM counts c LEFT JOIN clean_products p USING (parent_asin)
ORDER BY n_reviews DESC, parent_asin LIMIT 20
"""


_LABELLED = f"labelled AS (SELECT *, {_LABELS} FROM clean)"

LABEL_SENTIMENT = f"""
WITH {_CLEAN}, {_LABELLED}
SELECT user_id, asin, "timestamp", rating, sentiment_label FROM labelled
"""

FILLED_REVIEW_DEFAULTS = f"""
WITH {_CLEAN}, {_LABELLED}
SELECT user_id, asin, "timestamp", coalesce(helpful_vote, 0) AS helpful_vote,
       coalesce(verified_purchase, false) AS verified_purchase, coalesce(text, '') AS text,
       is_fake, sentiment_label
FROM labelled
"""

# Lower case; HTML tags, then runs of non-letters/digits, become one space; trimmed.
_CLEAN_TEXT = ("trim(regexp_replace(regexp_replace(lower(coalesce(text, '')), "
               "'</?[a-z][^>]*>', ' ', 'g'), '[^\\p{L}\\p{N}]+', ' ', 'g'), ' ')")

CLEAN_REVIEW_TEXT = f"""
WITH {_CLEAN}
SELECT user_id, asin, "timestamp", {_CLEAN_TEXT} AS clean_text FROM clean
"""

REVIEW_LENGTH_BY_LABEL = f"""
WITH {_CLEAN}, {_LABELLED},
words AS (SELECT *, CAST(CASE WHEN {_CLEAN_TEXT} = '' THEN 0
                              ELSE len(string_split({_CLEAN_TEXT}, ' ')) END AS BIGINT)
                    AS n_words FROM labelled),
tasks AS (SELECT 'fake' AS task, is_fake AS label, n_words FROM words
          UNION ALL SELECT 'sentiment', sentiment_label, n_words FROM words)
SELECT task, label, count(*) AS n_reviews, avg(n_words) AS avg_words,
       max(n_words) AS max_words, avg(CAST(n_words = 0 AS DOUBLE)) AS empty_share
FROM tasks GROUP BY task, label
"""

FLATTENED_PRODUCTS = f"""
WITH {_CLEAN_PRODUCTS}
SELECT parent_asin,
       CASE WHEN len(categories) > 0 THEN categories[len(categories)] END AS leaf_category,
       json_extract_string(details, '$.Brand') AS brand,
       json_extract_string(details, '$.Material') AS material
FROM clean_products
"""

CLASS_BALANCE = f"""
WITH {_CLEAN}, {_LABELLED},
tasks AS (SELECT 'fake' AS task, is_fake AS label FROM labelled
          UNION ALL SELECT 'sentiment', sentiment_label FROM labelled),
grouped AS (SELECT task, label, count(*) AS n_reviews FROM tasks GROUP BY task, label)
SELECT task, label, n_reviews, n_reviews / sum(n_reviews) OVER (PARTITION BY task) AS share
FROM grouped
"""

REVIEWER_ACTIVITY = f"""
WITH {_CLEAN}, {_LABELLED}
SELECT user_id, count(*) AS n_reviews, count(DISTINCT parent_asin) AS n_products,
       avg(rating) AS avg_rating, avg(CAST(verified_purchase AS DOUBLE)) AS verified_share,
       avg(is_fake) AS fake_share, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM labelled GROUP BY user_id
"""

PRODUCT_REVIEW_ROLLUP = f"""
WITH {_CLEAN}, {_LABELLED}
SELECT l.parent_asin, count(*) AS n_reviews, avg(rating) AS avg_rating,
       CAST(coalesce(sum(helpful_vote), 0) AS BIGINT) AS total_helpful_votes,
       avg(is_fake) AS fake_share, avg(sentiment_label) AS positive_share,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       l.parent_asin IN (SELECT parent_asin FROM products WHERE parent_asin IS NOT NULL)
         AS has_metadata
FROM labelled l GROUP BY l.parent_asin
"""

FAKE_RATE_BY_CATEGORY_MONTH = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT coalesce(main_category, 'UNKNOWN') AS category,
       strftime(make_timestamp("timestamp" * 1000), '%Y-%m') AS month, count(*) AS n_reviews,
       CAST(count(*) FILTER (WHERE is_fake = 1) AS BIGINT) AS n_fake, avg(is_fake) AS fake_rate
FROM enriched GROUP BY 1, 2
"""

PRICE_BAND_SUMMARY = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT CASE WHEN price IS NULL THEN 'unknown' WHEN price < 10 THEN 'under_10'
            WHEN price < 25 THEN '10_25' WHEN price < 50 THEN '25_50'
            WHEN price < 100 THEN '50_100' WHEN price < 500 THEN '100_500'
            ELSE '500_up' END AS band,
       count(*) AS n_reviews, avg(rating) AS avg_rating, avg(is_fake) AS fake_rate,
       avg(sentiment_label) AS positive_rate
FROM enriched GROUP BY 1
"""

STORE_SUMMARY = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT coalesce(lower(trim(store, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
                'unknown') AS store_key,
       count(DISTINCT parent_asin) AS n_products, count(*) AS n_reviews,
       avg(rating) AS avg_rating, avg(is_fake) AS fake_rate
FROM enriched GROUP BY 1
"""

NUMERIC_SUMMARY = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS},
v AS (SELECT 'rating' AS column_name, CAST(rating AS DOUBLE) AS x FROM clean
      UNION ALL SELECT 'helpful_vote', CAST(helpful_vote AS DOUBLE) FROM clean
      UNION ALL SELECT 'price', price FROM clean_products)
SELECT column_name, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       avg(x) AS mean, stddev_samp(x) AS stddev
FROM v GROUP BY column_name
"""

IMPUTED_PRICES = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED},
split AS (SELECT *, ('0x' || substr(md5('split42:' || user_id || '|' || asin || '|'
                                        || CAST("timestamp" AS VARCHAR)), 1, 8))::BIGINT % 100
                    < 80 AS is_train FROM enriched)
SELECT user_id, asin, "timestamp", is_train, price,
       coalesce(price, (SELECT avg(price) FROM split WHERE is_train)) AS price_filled
FROM split
"""

REJECT_SUMMARY_OF_DUMP = f"""
SELECT 'dump' AS source, coalesce(reject_reason, 'accepted') AS reason, count(*) AS n_rows
FROM ({VALIDATED_REVIEWS}) GROUP BY 2
"""

TOKENIZED_REVIEWS = f"""
WITH {_CLEAN}
SELECT user_id, asin, "timestamp",
       CASE WHEN {_CLEAN_TEXT} = '' THEN []::VARCHAR[]
            ELSE string_split({_CLEAN_TEXT}, ' ') END AS tokens
FROM clean
"""

# One row per review word left after stop words, with the review's labels.
_WORDS = f"""
words AS (
  SELECT user_id, asin, "timestamp", is_fake, w.term
  FROM (SELECT *, {_LABELS},
               CASE WHEN {_CLEAN_TEXT} = '' THEN []::VARCHAR[]
                    ELSE string_split({_CLEAN_TEXT}, ' ') END AS tokens FROM clean) r,
       unnest(r.tokens) AS w(term)
  WHERE w.term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL))
"""

TERM_FREQUENCIES = f"""
WITH {_CLEAN}, {_WORDS}
SELECT user_id, asin, "timestamp", term, count(*) AS tf
FROM words GROUP BY user_id, asin, "timestamp", term
"""

TFIDF_WEIGHTS = f"""
WITH {_CLEAN}, {_WORDS},
tf AS (SELECT user_id, asin, "timestamp", term, count(*) AS tf
       FROM words GROUP BY user_id, asin, "timestamp", term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT user_id, asin, "timestamp", term, tf, df,
       tf * ln(((SELECT count(*) FROM clean) + 1.0) / (df + 1.0)) AS weight
FROM tf JOIN df USING (term)
"""

TOP_TERMS_BY_CLASS = f"""
WITH {_CLEAN}, {_WORDS},
present AS (SELECT DISTINCT user_id, asin, "timestamp", is_fake, term FROM words
            WHERE is_fake IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE is_fake = 1) AS n1,
                  count(*) FILTER (WHERE is_fake = 0) AS n0
           FROM (SELECT *, {_LABELS} FROM clean) WHERE is_fake IS NOT NULL),
shares AS (
  SELECT term,
         CASE WHEN n1 = 0 THEN 0.0 ELSE count(*) FILTER (WHERE is_fake = 1) / n1 END
           AS share_fake,
         CASE WHEN n0 = 0 THEN 0.0 ELSE count(*) FILTER (WHERE is_fake = 0) / n0 END
           AS share_authentic
  FROM present, totals GROUP BY term, n1, n0)
SELECT CAST(row_number() OVER (ORDER BY share_fake - share_authentic DESC, term) AS INTEGER)
         AS rank,
       term, share_fake, share_authentic, share_fake - share_authentic AS lift
FROM shares
ORDER BY lift DESC, term LIMIT 25
"""

_PROFILED = ["user_id", "parent_asin", "asin", "timestamp", "rating", "helpful_vote",
             "verified_purchase", "title", "text", "images"]

PROFILE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS n_null, "
    f"count(DISTINCT \"{c}\") AS n_distinct FROM reviews"
    for c in _PROFILED)

_CORRELATED = ["price", "helpful_vote", "verified", "rating", "n_words", "is_fake",
               "sentiment_label"]

_FEATURES = f"""
feats AS (
  SELECT CAST(price AS DOUBLE) AS price, CAST(helpful_vote AS DOUBLE) AS helpful_vote,
         CAST(verified_purchase AS DOUBLE) AS verified, rating,
         CAST(CASE WHEN {_CLEAN_TEXT} = '' THEN 0
                   ELSE len(string_split({_CLEAN_TEXT}, ' ')) END AS DOUBLE) AS n_words,
         CAST(is_fake AS DOUBLE) AS is_fake, CAST(sentiment_label AS DOUBLE) AS sentiment_label
  FROM enriched)
"""


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    value = "1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
            f"count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 "
            f"OR min({a}) FILTER (WHERE {both}) = max({a}) FILTER (WHERE {both}) "
            f"OR min({b}) FILTER (WHERE {both}) = max({b}) FILTER (WHERE {both}) "
            f"THEN NULL ELSE {value} END AS corr FROM feats")


CORRELATION_MATRIX = (f"WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}, {_FEATURES} "
                      + " UNION ALL ".join(_pair_sql(a, b) for a in _CORRELATED
                                           for b in _CORRELATED))

DUPLICATE_TEXT_REVIEWS = f"""
WITH {_CLEAN}, {_LABELLED},
texts AS (SELECT *, {_CLEAN_TEXT} AS clean_text FROM labelled)
SELECT clean_text, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       count(DISTINCT parent_asin) AS n_products, avg(is_fake) AS fake_rate,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM texts WHERE clean_text <> ''
GROUP BY clean_text HAVING count(DISTINCT user_id) >= 2
"""

REVIEWER_BURST_DAYS = f"""
WITH {_CLEAN}, {_LABELLED}
SELECT user_id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
       count(*) AS n_reviews, count(DISTINCT parent_asin) AS n_products,
       avg(rating) AS avg_rating, avg(is_fake) AS fake_rate
FROM labelled GROUP BY 1, 2 HAVING count(*) >= 5
"""

# A delivered review line is usable JSON when it is one object whose known fields
# have the declared JSON kinds (JSON null or absent always allowed).
_KIND_OK = "coalesce(json_type(value, '$.{f}'), 'NULL') IN ({kinds}, 'NULL')"
_STRING_FIELDS = ["user_id", "parent_asin", "asin", "title", "text"]
_LINE_OK = " AND ".join(
    [_KIND_OK.format(f=f, kinds="'VARCHAR'") for f in _STRING_FIELDS]
    + [_KIND_OK.format(f=f, kinds="'BIGINT', 'UBIGINT'") for f in ("timestamp", "helpful_vote")]
    + [_KIND_OK.format(f="rating", kinds="'BIGINT', 'UBIGINT', 'DOUBLE'"),
       _KIND_OK.format(f="verified_purchase", kinds="'BOOLEAN'")])

_PARSED_REVIEW_LINES = f"""
checked AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN {_LINE_OK} ELSE false END AS ok
  FROM review_lines),
parsed AS (
  SELECT file_name, line_no, timezone('UTC', landed_at) AS landed_at,
         CASE WHEN ok THEN json_extract_string(value, '$.user_id') END AS user_id,
         CASE WHEN ok THEN json_extract_string(value, '$.parent_asin') END AS parent_asin,
         CASE WHEN ok THEN json_extract_string(value, '$.asin') END AS asin,
         CASE WHEN ok THEN CAST(json_extract(value, '$.timestamp') AS BIGINT) END AS "timestamp",
         CASE WHEN ok THEN CAST(json_extract(value, '$.rating') AS DOUBLE) END AS rating,
         CASE WHEN ok THEN CAST(json_extract(value, '$.helpful_vote') AS BIGINT) END
           AS helpful_vote,
         CASE WHEN ok THEN CAST(json_extract(value, '$.verified_purchase') AS BOOLEAN) END
           AS verified_purchase,
         CASE WHEN ok THEN json_extract_string(value, '$.title') END AS title,
         CASE WHEN ok THEN json_extract_string(value, '$.text') END AS text,
         CASE WHEN NOT ok THEN value END AS corrupt_record
  FROM checked)
"""

READ_REVIEW_LINES = f"WITH {_PARSED_REVIEW_LINES} SELECT * FROM parsed"

_LINE_REASONS = f"""
reasoned AS (
  SELECT *,
    CASE
      WHEN corrupt_record IS NOT NULL THEN 'corrupt'
      WHEN user_id IS NULL OR asin IS NULL OR parent_asin IS NULL
           OR regexp_full_match(parent_asin, '\\s*') THEN 'missing_key'
      WHEN rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
      WHEN helpful_vote < 0 THEN 'negative_votes'
      WHEN "timestamp" < 946684800000 OR "timestamp" >= 1893456000000 THEN 'bad_timestamp'
    END AS reason
  FROM parsed)
"""

INGESTED_REVIEW_LINES = f"""
WITH {_PARSED_REVIEW_LINES}, {_LINE_REASONS}
SELECT user_id, parent_asin, asin, "timestamp", rating, helpful_vote, verified_purchase, title,
       text, file_name, line_no, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, asin, "timestamp"
                                   ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
      FROM reasoned WHERE reason IS NULL)
WHERE rn = 1
"""

REJECT_SUMMARY = f"""
WITH {_PARSED_REVIEW_LINES}, {_LINE_REASONS}
SELECT 'dump' AS source, coalesce(reject_reason, 'accepted') AS reason, count(*) AS n_rows
FROM ({VALIDATED_REVIEWS}) GROUP BY 2
UNION ALL
SELECT 'delivery', coalesce(reason, 'accepted'), count(*) FROM reasoned GROUP BY 2
"""

_PRODUCT_STRING_FIELDS = ["parent_asin", "title", "main_category", "store"]
_PRODUCT_LINE_OK = " AND ".join(
    [_KIND_OK.format(f=f, kinds="'VARCHAR'").replace("(value", "(js")
     for f in _PRODUCT_STRING_FIELDS]
    + [_KIND_OK.format(f="price", kinds="'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'")
       .replace("(value", "(js"),
       _KIND_OK.format(f="details", kinds="'OBJECT'").replace("(value", "(js"),
       _KIND_OK.format(f="categories", kinds="'ARRAY'").replace("(value", "(js"),
       "coalesce(list_bool_and([coalesce(json_type(c), 'NULL') IN ('VARCHAR', 'NULL') "
       "for c in json_extract(js, '$.categories[*]')]), true)"])

# ``js`` is the line when it is valid JSON, else null, so JSON functions never
# see malformed text.
_PARSED_PRODUCT_LINES = f"""
valid AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM product_lines),
checked AS (
  SELECT *, coalesce(json_type(js) = 'OBJECT' AND {_PRODUCT_LINE_OK}, false) AS ok
  FROM valid),
parsed AS (
  SELECT file_name, line_no, timezone('UTC', landed_at) AS landed_at,
         CASE WHEN ok THEN json_extract_string(js, '$.parent_asin') END AS parent_asin,
         CASE WHEN ok THEN json_extract_string(js, '$.title') END AS title,
         CASE WHEN ok THEN json_extract_string(js, '$.main_category') END AS main_category,
         CASE WHEN ok THEN json_extract_string(js, '$.store') END AS store,
         CASE WHEN NOT ok THEN NULL
              WHEN json_type(js, '$.price') = 'VARCHAR'
                THEN json_extract_string(js, '$.price')
              WHEN json_type(js, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(js, '$.price') AS VARCHAR) END AS price_raw,
         CASE WHEN ok AND json_type(js, '$.categories') = 'ARRAY'
              THEN CAST(json_extract(js, '$.categories') AS VARCHAR[]) END AS categories,
         CASE WHEN ok AND json_type(js, '$.details') = 'OBJECT'
              THEN CAST(json_extract(js, '$.details') AS VARCHAR) END AS details,
         CASE WHEN NOT ok THEN value END AS corrupt_record
  FROM checked)
"""

READ_PRODUCT_LINES = f"WITH {_PARSED_PRODUCT_LINES} SELECT * FROM parsed"

_PRICE_OF_RAW = _PRICE.replace("price", "price_raw")

INGESTED_PRODUCT_LINES = f"""
WITH {_PARSED_PRODUCT_LINES}
SELECT parent_asin, title, main_category, store, {_PRICE_OF_RAW} AS price, categories, details,
       landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin
                                   ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
      FROM parsed
      WHERE corrupt_record IS NULL AND parent_asin IS NOT NULL
            AND NOT regexp_full_match(parent_asin, '\\s*'))
WHERE rn = 1
"""

LANDED_CLEAN_REVIEWS = f"""
WITH {_CLEAN}
SELECT *, CAST(year(make_timestamp("timestamp" * 1000)) AS INTEGER) AS review_year FROM clean
"""

LANDED_CLEAN_PRODUCTS = f"""
WITH {_CLEAN_PRODUCTS}
SELECT *, CASE WHEN len(categories) > 0 THEN categories[len(categories)] END AS leaf_category,
       json_extract_string(details, '$.Brand') AS brand
FROM clean_products
"""

_SPLIT = ("('0x' || substr(md5('split42:' || user_id || '|' || asin || '|' "
          "|| CAST(\"timestamp\" AS VARCHAR)), 1, 8))::BIGINT % 100 < 80")

LABELLED_REVIEWS = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED}
SELECT user_id, asin, "timestamp", parent_asin, rating, coalesce(helpful_vote, 0) AS helpful_vote,
       coalesce(verified_purchase, false) AS verified_purchase, {_CLEAN_TEXT} AS clean_text,
       price, main_category, is_fake, sentiment_label, {_SPLIT} AS is_train
FROM enriched
"""

UPSERTED_REVIEWS = f"""
WITH {_PARSED_REVIEW_LINES}, {_LINE_REASONS}, {_CLEAN},
delivery AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, asin, "timestamp"
                                              ORDER BY landed_at DESC, file_name DESC,
                                                       line_no DESC) AS rn
                 FROM reasoned WHERE reason IS NULL) WHERE rn = 1)
SELECT user_id, asin, "timestamp", parent_asin, rating, helpful_vote, verified_purchase, title,
       text, 'delivery' AS source FROM delivery
UNION ALL
SELECT user_id, asin, "timestamp", parent_asin, rating, helpful_vote, verified_purchase, title,
       text, 'dump' FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM delivery d WHERE d.user_id = c.user_id AND d.asin = c.asin
                  AND d."timestamp" = c."timestamp")
"""

UPSERTED_PRODUCTS = f"""
WITH {_CLEAN_PRODUCTS}, delivery AS ({INGESTED_PRODUCT_LINES})
SELECT parent_asin, title, main_category, store, price, categories, details,
       'delivery' AS source FROM delivery
UNION ALL
SELECT parent_asin, title, main_category, store, price, categories, details, 'dump'
FROM clean_products WHERE parent_asin NOT IN (SELECT parent_asin FROM delivery)
"""

_SELECTION_CANDIDATES = "('price', 'helpful_vote', 'verified', 'n_words')"

SELECTED_FEATURES = f"""
WITH matrix AS ({CORRELATION_MATRIX}),
ranked AS (
  SELECT CASE feature_a WHEN 'is_fake' THEN 'fake' ELSE 'sentiment' END AS task,
         CAST(row_number() OVER (PARTITION BY feature_a
                                 ORDER BY abs(corr) DESC NULLS LAST, feature_b) AS INTEGER)
           AS rank,
         feature_b AS feature, corr
  FROM matrix
  WHERE feature_a IN ('is_fake', 'sentiment_label') AND feature_b IN {_SELECTION_CANDIDATES})
SELECT * FROM ranked WHERE rank <= 3
"""

PRODUCT_REVIEW_BURSTS = f"""
WITH {_CLEAN}, {_LABELLED},
daily AS (
  SELECT parent_asin, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
         count(*) AS n_reviews, avg(is_fake) AS fake_rate
  FROM labelled GROUP BY 1, 2),
scored AS (
  SELECT *, coalesce(sum(n_reviews) OVER (
              PARTITION BY parent_asin ORDER BY CAST(day - DATE '1970-01-01' AS BIGINT)
              RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) / 28.0 AS trailing_mean
  FROM daily)
SELECT parent_asin, day, n_reviews, trailing_mean, fake_rate FROM scored
WHERE n_reviews >= 3 AND n_reviews >= 3.0 * trailing_mean
"""

REMOVED_STOP_WORDS = f"""
WITH {_CLEAN}, stop AS (SELECT list(word) AS words FROM stop_words WHERE word IS NOT NULL),
tokens AS (SELECT user_id, asin, "timestamp",
                  CASE WHEN {_CLEAN_TEXT} = '' THEN []::VARCHAR[]
                       ELSE string_split({_CLEAN_TEXT}, ' ') END AS tokens FROM clean)
SELECT user_id, asin, "timestamp",
       [t FOR t IN tokens IF NOT list_contains(stop.words, t)] AS words
FROM tokens, stop
"""

STRUCTURED_FEATURES = f"""
WITH {_CLEAN}, {_CLEAN_PRODUCTS}, {_ENRICHED},
split AS (SELECT *, {_SPLIT} AS is_train FROM enriched)
SELECT user_id, asin, "timestamp",
       [coalesce(price, (SELECT avg(price) FROM split WHERE is_train)),
        CAST(coalesce(helpful_vote, 0) AS DOUBLE),
        CASE WHEN verified_purchase THEN 1.0 ELSE 0.0 END]::DOUBLE[] AS features,
       is_fake, sentiment_label
FROM split
"""

_DELIVERY_CLEAN = f"""
delivery AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, asin, "timestamp"
                                              ORDER BY landed_at DESC, file_name DESC,
                                                       line_no DESC) AS rn
                 FROM reasoned WHERE reason IS NULL) WHERE rn = 1)
"""

STREAM_DAILY_REVIEW_COUNTS = f"""
WITH {_PARSED_REVIEW_LINES}, {_LINE_REASONS}, {_DELIVERY_CLEAN}
SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS n_reviews,
       avg(rating) AS avg_rating
FROM delivery GROUP BY 1
"""

STREAM_CATEGORY_FAKE_RATE = f"""
WITH {_PARSED_REVIEW_LINES}, {_LINE_REASONS}, {_DELIVERY_CLEAN}, {_CLEAN_PRODUCTS},
labelled AS (SELECT d.*, p.main_category, {_LABELS}
             FROM delivery d LEFT JOIN clean_products p USING (parent_asin))
SELECT coalesce(main_category, 'UNKNOWN') AS category, count(*) AS n_reviews,
       CAST(count(*) FILTER (WHERE is_fake = 1) AS BIGINT) AS n_fake, avg(is_fake) AS fake_rate
FROM labelled GROUP BY 1
"""

STREAM_LATE_ARRIVALS = f"""
WITH {_PARSED_REVIEW_LINES}, {_LINE_REASONS},
accepted AS (SELECT *, epoch_ms(landed_at) - "timestamp" AS delay_ms
             FROM reasoned WHERE reason IS NULL)
SELECT CAST(landed_at AS DATE) AS landed_day, count(*) AS n_lines,
       count(*) FILTER (WHERE delay_ms > 604800000) AS n_late,
       CAST(max(floor(delay_ms / 86400000.0)) AS BIGINT) AS max_delay_days
FROM accepted GROUP BY 1
"""

PRODUCT_RATING_DRIFT = f"""
WITH {_CLEAN}, {_LABELLED},
yearly AS (
  SELECT parent_asin, CAST(year(make_timestamp("timestamp" * 1000)) AS INTEGER) AS review_year,
         count(*) AS n_reviews, avg(rating) AS avg_rating, avg(is_fake) AS fake_rate
  FROM labelled GROUP BY 1, 2)
SELECT *, lag(avg_rating) OVER w AS previous_avg_rating,
       avg_rating - lag(avg_rating) OVER w AS rating_change
FROM yearly WINDOW w AS (PARTITION BY parent_asin ORDER BY review_year)
"""
