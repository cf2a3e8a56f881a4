"""Quality rules: counts that give junk away, and a likelihood ratio against trusted text.

The rules run in two steps over every document.  First come plain counts of one
text (repeated words, repeated lines, symbols).  Then each document's hashed word
unigrams and bigrams are scored under two multinomials, one of the trusted texts
and one of the whole corpus; the mean log-likelihood ratio says whether the text
reads like the trusted ones.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sequence import broadcast_if_small
from riskloom.llm.words import WORD, computed_once, words_column

BUCKETS = 1 << 14
#: Pseudo-count of each bucket in either multinomial.
SMOOTHING = 1.0
#: A document is kept from this mean log-likelihood ratio on.
LEAST_RATIO = -0.1
WINDOW = 5


def _pairs(hashes: Column) -> Column:
    """Hashes of the pairs of neighbouring words, from the words' hashes."""
    following = F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.transform(following, lambda h, i: F.get(hashes, i).bitwiseXOR(F.shiftleft(h, 1)))


def _repeated_words(hashes: Column, pairs: Column) -> Column:
    """Number of words that lie in a 5-word window found twice or more in the text."""
    n = F.size(hashes)

    def covered(keys: Column) -> Column:
        by_key = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def starts(ranked: Column) -> Column:
            key = lambda j: F.get(ranked, j)["k"]
            marked = F.transform(
                ranked, lambda x, j: F.when((x["k"] == key(j + 1)) | (x["k"] == key(j - 1)), x["i"]))
            return F.sort_array(F.array_compact(marked))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda x, j: F.least(F.get(at, j + 1) - x, F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _let(_let(by_key, starts), length))

    windows = F.transform(
        F.slice(pairs, 1, F.greatest(n - (WINDOW - 1), F.lit(0))),
        lambda pair, i: F.xxhash64(pair, F.get(pairs, i + 2), F.get(hashes, i + 4)))
    return F.when(n <= WINDOW, F.lit(0)).otherwise(_let(windows, covered)).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, as a lambda's variable."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the plain counts of each text and the verdict they give (``base_failed``).

    n_words; word_chars, the code points in words; n_symbols, characters of ``#*$%&|<>``;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, words in
    5-word windows found twice or more (windows are compared by 64-bit hashes within one
    text).  A null or empty text has zeros and fails.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    df = computed_once(docs, "_words", words_column(text))
    df = computed_once(df, "_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    df = computed_once(df, "_pairs", _pairs(F.col("_hashes")))
    df = computed_once(df, "_lines", lines)
    df = computed_once(df, "n_repeat_words", _repeated_words(F.col("_hashes"), F.col("_pairs")))
    n = F.size("_words").cast("long")
    return df.select(
        *docs.columns, F.concat("_hashes", "_pairs").alias("_ngrams"),
        n.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n < 10) | (100 * F.col("n_repeat_words") > 20 * n)).alias("base_failed"),
    )


def _bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(BUCKETS - 1).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row with ``ratios``: each bucket's log probability in trusted text less that in all text.

    ``trusted`` names trusted documents by id.  All documents count for the corpus.  Without
    trusted words every ratio is zero.
    """
    known = trusted.select(F.col(id_col).alias("_id")).where("_id IS NOT NULL").distinct()
    # While the ids are few, the texts needn't be shuffled to meet them.
    known, _ = broadcast_if_small(known.withColumn("_trusted", F.lit(1)))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    texts = texts.join(known, "_id", "left")
    texts = computed_once(texts, "_hashes", F.transform(words_column("_text"), lambda w: F.xxhash64(w)))
    texts = computed_once(texts, "_ngrams", F.concat("_hashes", _pairs(F.col("_hashes"))))
    counts = (
        texts.select("_trusted", F.explode("_ngrams").alias("_ngram"))
        .groupBy(_bucket(F.col("_ngram")).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("t"))
    )
    # BUCKETS rows from here on.
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").na.fill(0)
    one = filled.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"),
                     F.sort_array(F.collect_list(F.struct("bucket", "n", "t"))).alias("buckets"))

    def log_share(part: Column, whole: str) -> Column:
        return F.log((part + SMOOTHING) / (F.col(whole) + SMOOTHING * BUCKETS))

    return one.select(F.transform("buckets", lambda b: F.when(
        F.col("all_t") > 0, log_share(b["t"], "all_t") - log_share(b["n"], "all_n")).otherwise(0.0)).alias("ratios"))


def rate_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text: str = "text",
                   least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the text counts, ``log_ratio`` and ``kept`` to every document.

    ``kept`` is false where the plain counts fail, else true from ``least_ratio`` on.
    ``log_ratio`` is the mean over the text's n-grams, null for a text without words.
    Repeated rows are rated alike, and an empty table gives an empty one.  Columns of
    ``docs`` that have the name of a result are replaced.
    """
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
               "log_ratio", "kept"]
    plain = docs.drop(*results)
    ratios = log_ratios(docs, trusted, id_col, text).scalar()
    df = text_counts(plain, text).withColumn("_ratios", ratios)
    ratio = lambda ngram: F.get("_ratios", _bucket(ngram))
    total = F.aggregate("_ngrams", F.lit(0.0), lambda s, ngram: s + ratio(ngram))
    df = df.withColumn("log_ratio", F.when(F.size("_ngrams") > 0, total / F.size("_ngrams")))
    kept = ~F.col("base_failed") & F.coalesce(F.col("log_ratio") >= least_ratio, F.lit(False))
    return df.select(*plain.columns, *results[:-1], kept.alias("kept"))
