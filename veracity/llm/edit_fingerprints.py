"""Document fingerprints that follow edit distance, by order min-hashing.

The k-mers of a text are the runs of ten characters that start at each of its characters; one that
occurs again counts as a new one through its occurrence number. The k-mers are dealt into 64 bins
by hash. Each bin keeps its two smallest in the order in which they stand in the text, as one hash
of that pair. Texts agree on a bin if they have the same k-mers there in the same order, so moving
text around costs likeness as changing it does.

All of it is column expressions. A k-mer is one long: its hash in the high bits, its place in the
low ones, so that sorting brings equal k-mers together in text order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER = 10
BIN_BITS = 6
#: Places count the bytes of a text with four bytes a character, of which a row holds at most 2^31.
PLACE_BITS = 31
_PLACE = (1 << PLACE_BITS) - 1
_BIN = -1 << (64 - BIN_BITS)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body's own lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash_of(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(~_PLACE))


def _place_of(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(_PLACE))


def _bin_of(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(_BIN))


def _sorted_kmers(text: Column) -> Column:
    """Every k-mer of the text; a shorter text is one."""
    def hashed(codes: Column) -> Column:
        last = F.greatest(F.length(codes) - 4 * KMER, F.lit(0)) + 1
        return F.transform(F.sequence(F.lit(1), last, F.lit(4)), lambda at: _hash_of(
            F.xxhash64(F.substr(codes, at, F.lit(4 * KMER)))).bitwiseOR(at.cast("long")))

    return F.sort_array(_with(F.encode(text, "UTF-32"), hashed))


def _repeats(kmers: Column) -> Column:
    """The k-mers that stood in the text before."""
    return _with(kmers, lambda k: F.filter(k, lambda x, i: F.get(k, i - 1) >= _hash_of(x)))


def _renumbered(repeats: Column) -> Column:
    """Repeated k-mers hashed anew with their occurrence numbers, sorted."""
    def number(k: Column) -> Column:
        starts = F.filter(F.transform(k, lambda x, i: F.when(
            (i == 0) | (F.get(k, i - 1) < _hash_of(x)), i)), lambda i: i.isNotNull())
        runs = _with(starts, lambda s: F.transform(s, lambda at, j: F.sequence(
            F.lit(1), F.coalesce(F.get(s, j + 1), F.size(k)) - at)))
        return F.zip_with(k, F.flatten(runs), lambda x, n: _hash_of(
            F.xxhash64(_hash_of(x), n)).bitwiseOR(_place_of(x)))

    return F.sort_array(_with(repeats, number))


def _smallest(kmers: Column) -> Column:
    """The first two of each bin, and those behind a repeated k-mer: among them are the two
    smallest different k-mers of each bin."""
    later = _with(kmers, lambda k: F.filter(k, lambda x, i: (F.get(k, i - 2) < _bin_of(x)) | (
        F.get(k, i - 2) >= _hash_of(F.get(k, i - 1)))))
    return F.concat(F.slice(kmers, 1, 2), later)


def _signatures(kmers: Column) -> Column:
    """One integer for each bin, which its first bits name: a hash of its two smallest k-mers in
    text order, or of the only one."""
    def sign(k: Column, x: Column, i: Column) -> Column:
        following = F.get(k, i + 1)
        other = F.when(_bin_of(following) == _bin_of(x), following).otherwise(x)
        swapped = _place_of(other) < _place_of(x)
        pair = F.xxhash64(_hash_of(F.when(swapped, other).otherwise(x)), _hash_of(F.when(swapped, x).otherwise(other)))
        signature = F.shiftright(_bin_of(x).bitwiseOR(F.shiftrightunsigned(pair, BIN_BITS)), 32).cast("int")
        return F.when((i == 0) | (F.get(k, i - 1) < _bin_of(x)), signature)

    return _with(kmers, lambda k: F.filter(F.transform(k, lambda x, i: sign(k, x, i)), lambda h: h.isNotNull()))


def with_fingerprint(docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Adds the text's fingerprint: an array of integers, one for each bin that has k-mers.

    A text shorter than a k-mer is one k-mer. Null and empty texts have an empty fingerprint.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    firsts = F.array_except(_smallest(F.col("_kmers")), F.col("_repeats"))
    found = _signatures(F.sort_array(F.concat(firsts, _renumbered(F.col("_repeats")))))
    return (docs.withColumn("_kmers", _sorted_kmers(text)).withColumn("_repeats", _repeats(F.col("_kmers")))
            .withColumn(output_col, F.when(text != "", found).otherwise(F.array().cast("array<int>")))
            .drop("_kmers", "_repeats"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the bins that either text fills; 1 for two texts without any."""
    bins = F.size(F.array_union(*(F.transform(x, lambda h: F.shiftrightunsigned(h, 32 - BIN_BITS))
                                  for x in (a, b))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(bins, F.lit(1)))


def with_next(docs: DataFrame, id_col: str, slots: int) -> tuple[DataFrame, Window]:
    """Rows with _slot and _extra, and a window in which lead() finds the next row by id.

    Ids are cut into ``slots`` ranges of about equal counts. The first row of each range is also
    put behind the range before, marked _extra, so no task needs more than its range. The very
    first row follows the last one.
    """
    shares = [i / slots for i in range(1, slots)]
    limits = docs.agg(F.percentile_approx(id_col, shares, 10_000)).first()[0] if shares else None
    limits = F.lit(sorted(set(limits or ()))).cast("array<long>")
    slot = F.size(F.filter(limits, lambda limit: limit < F.col(id_col)))
    firsts = docs.groupBy(slot.alias("s")).agg(F.min(id_col).alias("id")).orderBy("s").collect()
    ids, before = [r["id"] for r in firsts], [firsts[i - 1]["s"] for i in range(len(firsts))]
    rows = docs.select("*", slot.alias("_slot"), F.lit(0).alias("_extra"))
    if ids:
        target = F.get(F.lit(before), F.array_position(F.lit(ids), F.col(id_col)).cast("int") - 1)
        rows = rows.union(docs.where(F.col(id_col).isin(ids)).select(
            "*", target.alias("_slot"), F.lit(1).alias("_extra")))
    return rows, Window.partitionBy("_slot").orderBy("_extra", id_col)


def edited_fingerprints(docs: DataFrame, slots: int, id_col: str = "doc_id", text_col: str = "text"
                        ) -> DataFrame:
    """Fingerprints of each text, of an edited version of it, and how alike they are.

    The edited text has the last quarter of its characters replaced by as many from the start of
    the next document, by id. Returns doc_id, n_chars, edited, the two fingerprints as arrays, and
    near_edited and near_next (likeness to the edited text and to the next document). Null texts
    count as empty. Rows without an id are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows, following = with_next(docs, "doc_id", slots)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - quarter),
                      F.substr(F.lead("text", 1, "").over(following), F.lit(1), quarter))
    both = (with_fingerprint(rows, "text", "fingerprint")
            .select("*", edited.alias("edited"), F.lead("fingerprint").over(following).alias("_next"))
            .where("_extra = 0"))
    return (with_fingerprint(both, "edited", "edited_fingerprint")
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "fingerprint",
                    "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("_next")).alias("near_next")))
