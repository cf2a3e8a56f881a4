"""Document fingerprints by I-Match with several randomised lexicons, with DataFrame expressions alone.

A text is known by its distinct terms, less those that too many documents have.  Each of many lexicons holds a
random part of all terms; the terms of a text that it holds are sorted and hashed.  Texts that share a part of
their terms get equal hashes from some lexicons, so the share of equal hashes tells how alike they are.  For
that a lexicon must hold about one term of a text: there are sparser lexicons for texts with more terms, and a
fingerprint has the hashes of the two levels that suit its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import computed_once
from riskloom.session import shared_dir

#: Least inverse document frequency of a term that counts, ln(documents / documents with the term): over 40 %
#: of all documents is too many.  That is above any share that the copies of one text should have.
LEAST_IDF = 0.916
#: Document frequencies are counted for so many groups of hashed terms.
TERM_GROUPS = 1 << 16
#: Lexicons on each level, a power of two. Every level holds half of the terms of the one before.
LEXICONS = 128
#: Documents that are put in order together, and the largest number of such groups.
GROUP_ROWS = 512
MOST_GROUPS = 1 << 16

_NO_TERM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_HASH_BITS = 20


def term_hashes(text: str) -> Column:
    """Sorted hashes of a text column's distinct terms: runs of ASCII letters, digits and all other characters."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_TERM, -1), lambda w: w != "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def _whole_numbers(values: list[int]) -> Column:
    """A constant array, also a long one."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def known_terms(docs: DataFrame, text: str = "text", least_idf: float = LEAST_IDF) -> list[int]:
    """The lexicon as TERM_GROUPS bits, 64 in a number: groups of terms that documents have, but not too many."""
    group = F.pmod("term", F.lit(TERM_GROUPS)).cast("int").alias("group")
    counts = docs.select(F.explode(term_hashes(text)).alias("term")).groupBy(group).agg(F.count(F.lit(1)).alias("df"))
    sound = counts.where(F.log(F.lit(float(docs.count())) / F.col("df")) >= least_idf)
    bits = sound.groupBy((F.col("group") / 64).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, group % 64)")).alias("bits"))
    found = dict(bits.collect())  # TERM_GROUPS / 64 rows at most
    return [found.get(at, 0) for at in range(TERM_GROUPS // 64)]


def _lexicon_hashes(held: str) -> Column:
    """Hash of the terms that each lexicon of a level holds, for those that hold any of ``held``."""

    def hashed(lexicon: Column) -> Column:
        terms = F.xxhash64(F.filter(held, lambda h: F.pmod(h, F.lit(LEXICONS)) == lexicon))
        return (lexicon * (1 << _HASH_BITS) + F.pmod(terms, F.lit(1 << _HASH_BITS))).cast("int")

    return F.transform(F.array_distinct(F.transform(held, lambda h: F.pmod(h, F.lit(LEXICONS)))), hashed)


def with_fingerprint(df: DataFrame, name: str, text: str, lexicon: list[int]) -> DataFrame:
    """Add ``name``: the ``level`` that suits the text, the ``hashes`` of its lexicons and those of the ``next`` level.

    A text without any term of the lexicon counts with all its terms, one without terms has no hashes.
    """
    bits = _whole_numbers(lexicon)

    def known(h: Column) -> Column:
        group = F.pmod(h, F.lit(TERM_GROUPS)).cast("int")
        return F.call_function("getbit", F.get(bits, F.shiftright(group, 6)), group % 64) == 1

    df = computed_once(df, "_all", term_hashes(text))
    df = computed_once(df, "_terms", F.filter("_all", known))
    df = computed_once(df, "_terms_used", F.when(F.size("_terms") > 0, F.col("_terms")).otherwise(F.col("_all")))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.size("_terms_used") * 2 / F.lit(LEXICONS)))).cast("int")
    df = computed_once(df, "_level", F.coalesce(level, F.lit(0)))
    for step in range(2):
        spread = F.call_function("shiftleft", F.lit(LEXICONS).cast("long"), F.col("_level") + step)
        df = computed_once(df, f"_held{step}", F.filter("_terms_used", lambda h: F.pmod(h, spread) < LEXICONS))
    made = F.struct(F.col("_level").alias("level"), _lexicon_hashes("_held0").alias("hashes"), _lexicon_hashes("_held1").alias("next"))
    return computed_once(df, name, made).drop("_all", "_terms", "_terms_used", "_level", "_held0", "_held1")


def likeness(a: str, b: str) -> Column:
    """Part of the lexicons holding terms of either text that give both the same hash, from 0 to 1.

    It is taken on the sparser level of the two texts; without a common level they are too different in size
    to be alike.  Two texts without terms are alike.
    """
    ahead = F.col(f"{a}.level") - F.col(f"{b}.level")
    of_a = F.when(ahead >= 0, F.col(f"{a}.hashes")).otherwise(F.col(f"{a}.next"))
    of_b = F.when(ahead <= 0, F.col(f"{b}.hashes")).otherwise(F.col(f"{b}.next"))

    def lexicons(hashes: Column) -> Column:
        return F.transform(hashes, lambda e: F.shiftright(e, _HASH_BITS))

    either = F.size(F.array_union(lexicons(of_a), lexicons(of_b)))
    share = F.when((F.abs(ahead) <= 1) & (either > 0), F.size(F.array_intersect(of_a, of_b)) / either)
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def as_text(fingerprint: str) -> Column:
    """The fingerprint in hexadecimal digits: two for the level, then eight for each hash; empty without terms."""
    hashes = F.array_join(F.transform(F.concat(f"{fingerprint}.hashes", f"{fingerprint}.next"), lambda e: F.lpad(F.lower(F.hex(e)), 8, "0")), "")
    return F.when(hashes == "", "").otherwise(F.concat(F.lpad(F.lower(F.hex(f"{fingerprint}.level")), 2, "0"), hashes))


def _in_order(docs: DataFrame) -> DataFrame:
    """Add ``group``, a stretch in the order of ``id``, and ``after``: 1 for a copy of the row that follows the stretch.

    After the last row comes the first.  Rows without an id are in no order.
    """
    ids = docs.select("id").where("id IS NOT NULL")
    groups = min(MOST_GROUPS, ids.count() // GROUP_ROWS + 1)
    ranges = ids.repartitionByRange(groups, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("first"))
    firsts = sorted(r["first"] for r in ranges.collect()) or [0]
    bounds, steps = _whole_numbers(firsts), [1 << k for k in range(len(firsts).bit_length() - 1, -1, -1)]
    group = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step) <= F.col("id"), at + step).otherwise(at))
    # Those in no order are dealt evenly.
    group = F.when(F.col("id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(len(firsts))).cast("int")).otherwise(group)
    placed = computed_once(docs, "group", group)
    before = F.pmod(F.col("group") - 1, F.lit(len(firsts)))
    copy = F.when(F.get(bounds, F.col("group")) == F.col("id"), F.struct(before.alias("group"), F.lit(1).alias("after")))
    own = F.struct("group", F.lit(0).alias("after"))
    return placed.withColumn("place", F.explode(F.array_compact(F.array(own, copy)))).select("id", "text", "place.*")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``n_chars``, ``fingerprint``, how alike it is to the next document (``near_next``), and how
    well it outlasts a heavy edit: ``edited``, ``edited_fingerprint`` and ``near_edited``.

    The edit replaces the last half of the text (rounded down) by as many characters from the start of the next
    document, or all that it has.  The next one has the next larger id; after the last comes the first, and rows
    that share an id follow each other by the hash of their text.  Null texts count as empty.  Rows without an id
    have no next one, so all that depends on it is null.
    """
    shared_dir(docs.sparkSession)
    lexicon = known_terms(docs, text)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    # The texts are moved once; the window below finds them where it needs them.
    dealt = with_fingerprint(_in_order(texts).repartition("group"), "marks", "text", lexicon)
    order = Window.partitionBy("group").orderBy("after", "id", F.xxhash64("text"))
    following = F.when(F.col("id").isNotNull(), F.lead(F.struct("text", "marks")).over(order))
    pairs = dealt.withColumn("next", following).where("after = 0").withColumn("next_marks", F.col("next.marks"))
    size = F.length("text")
    taken = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - taken), F.substring("next.text", F.lit(1), taken))
    found = with_fingerprint(computed_once(pairs, "edited", edited), "edited_marks", "edited", lexicon)
    there = F.col("edited").isNotNull()
    return found.select(
        F.col("id").alias(id_col), size.cast("long").alias("n_chars"), "edited", as_text("marks").alias("fingerprint"),
        F.when(there, as_text("edited_marks")).alias("edited_fingerprint"),
        F.when(there, likeness("marks", "edited_marks")).alias("near_edited"),
        F.when(there, likeness("marks", "next_marks")).alias("near_next"))
