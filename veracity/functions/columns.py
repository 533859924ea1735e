"""Column expressions shared by the review jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review timestamps outside [2000-01-01, 2030-01-01) in epoch milliseconds are
# rejected; timestamps written in seconds fall below the lower bound.
MIN_REVIEW_MS = 946684800000
MAX_REVIEW_MS = 1893456000000

# An HTML tag: '<', an optional '/', a letter, then anything but '>' up to '>'.
HTML_TAG_PATTERN = r"</?[a-z][^>]*>"
# A run of characters that are neither Unicode letters nor Unicode digits.
NON_WORD_RUN_PATTERN = r"[^\p{L}\p{N}]+"
# Characters removed from a raw price before it is read as a number.
PRICE_NOISE_PATTERN = r"(?U)[$,\s]"
# A plain non-negative decimal amount.
PLAIN_AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Salt and share of the stable train/test assignment.
SPLIT_SALT = "split42"
TRAIN_PERCENT = 80

MS_PER_DAY = 86_400_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Lower-case text with HTML tags and punctuation turned into single spaces.

    Null text counts as empty. The result never holds upper-case letters or two
    spaces in a row, and cleaning it again changes nothing.
    """
    lowered = F.lower(F.coalesce(col_(text), F.lit("")))
    # Most texts have no tag, and looking for one character is much faster than for the pattern.
    no_tags = (F.when(F.contains(lowered, F.lit("<")), F.regexp_replace(lowered, HTML_TAG_PATTERN, " "))
               .otherwise(lowered))
    spaced = F.regexp_replace(no_tags, NON_WORD_RUN_PATTERN, " ")
    return F.trim(spaced)


def word_tokens(cleaned: str | Column) -> Column:
    """Words of cleaned text; empty text gives an empty list."""
    c = col_(cleaned)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def word_count(cleaned: str | Column) -> Column:
    """Number of space-separated words of cleaned text, 0 when empty."""
    c = col_(cleaned)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " "))).cast("bigint")


def parse_price(raw: str | Column) -> Column:
    """Raw price text as a double, or null unless it is a plain non-negative amount.

    '$', ',' and white space are removed first, so '$1,299.00' gives 1299.0 while
    ranges ('12.99 - 18.19'), signed values and words give null.
    """
    stripped = F.regexp_replace(col_(raw), PRICE_NOISE_PATTERN, "")
    return F.when(stripped.rlike(PLAIN_AMOUNT_PATTERN), stripped.cast("double"))


def label_fake(helpful_vote: str | Column = "helpful_vote",
               verified: str | Column = "verified_purchase") -> Column:
    """1 with no helpful votes and no verified purchase, 0 with votes or a verified
    purchase, null when missing values leave it open."""
    hv, vp = col_(helpful_vote), col_(verified)
    return (F.when((hv == 0) & (vp == F.lit(False)), F.lit(1))
            .when((hv > 0) | (vp == F.lit(True)), F.lit(0))
            .cast("int"))


def label_sentiment(rating: str | Column = "rating") -> Column:
    """1 for ratings 4 and 5, 0 for 1 and 2, null otherwise (rating 3)."""
    r = col_(rating)
    return (F.when(r.isin(4.0, 5.0), F.lit(1))
            .when(r.isin(1.0, 2.0), F.lit(0))
            .cast("int"))


def split_hash(user_id: str | Column = "user_id", asin: str | Column = "asin",
               timestamp: str | Column = "timestamp", salt: str = SPLIT_SALT) -> Column:
    """The first 8 hex digits of md5('<salt>:user|asin|timestamp') as a number.

    It depends only on the review key, never on partitioning or row order.
    """
    key = F.concat(F.lit(salt + ":"), col_(user_id), F.lit("|"), col_(asin), F.lit("|"),
                   col_(timestamp).cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def split_bucket(user_id: str | Column = "user_id", asin: str | Column = "asin",
                 timestamp: str | Column = "timestamp", salt: str = SPLIT_SALT) -> Column:
    """0-99 bucket of a review, the same in every run."""
    return (split_hash(user_id, asin, timestamp, salt) % 100).cast("int")


def fold(folds: int) -> Column:
    """Cross-validation fold of a review from 0 on, independent of its 0-99 bucket."""
    return (F.floor(split_hash() / 100) % folds).cast("int")


def is_train(user_id: str | Column = "user_id", asin: str | Column = "asin",
             timestamp: str | Column = "timestamp", train_percent: int = TRAIN_PERCENT) -> Column:
    return split_bucket(user_id, asin, timestamp) < train_percent


def review_date(ts_ms: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-millisecond timestamp (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(col_(ts_ms) / MS_PER_DAY).cast("int"))


def review_month(ts_ms: str | Column = "timestamp") -> Column:
    """UTC calendar month 'YYYY-MM' of an epoch-millisecond timestamp."""
    return F.date_format(review_date(ts_ms), "yyyy-MM")


def review_year(ts_ms: str | Column = "timestamp") -> Column:
    return F.year(review_date(ts_ms)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp column (independent of the session zone)."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / (MS_PER_DAY * 1000)).cast("int"))


def mean_of_true(flag: str | Column) -> Column:
    """Share of true among non-null booleans; null when there are none."""
    return F.avg(col_(flag).cast("double"))


def category_or_unknown(category: str | Column = "main_category") -> Column:
    return F.coalesce(col_(category), F.lit("UNKNOWN"))
