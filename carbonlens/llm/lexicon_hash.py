"""Document fingerprints from lexicon terms (I-Match with randomised lexicons).

The lexicon is the terms whose inverse document frequency lies in a band: neither
so common that all documents share them nor so rare that one typing error makes
them. It is thinned out at random, by powers of two, and dealt into 32 subsets.
A fingerprint holds one hash for each subset, over the sorted distinct terms
that the document has in it. Long documents take a thinner lexicon, so that a
subset holds about one of their terms and an edit leaves most hashes alone.

Defined cases: a null text counts as empty; texts without any lexicon term use
all their terms; texts without any term have an empty fingerprint, equal to each
other. Equal texts have equal fingerprints. Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.llm.common import bitmap, in_bitmap, let

SUBSETS = 32
TERM_BITS = 24
LEAST_IDF, MOST_IDF = 3.0, 8.5
# Terms of a document that its lexicon keeps at least, where it has so many.
KEPT_TERMS = 16
DOCUMENTS_PER_BLOCK, MOST_BLOCKS = 3000, 2000


def terms(text: Column) -> Column:
    """The distinct terms of a text, as hashes: letters and digits in a row, lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text: str = "text", least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> Column:
    """The terms within the band over all documents, as a bitmap of fixed size.

    Terms are told apart by 24 bits of their hash. The rare ones that share a
    place add a vanishing part of the documents to each other's frequency.
    """
    slot = lambda t: t.bitwiseAND(F.lit((1 << TERM_BITS) - 1)).cast("int")
    found = docs.select(F.explode(F.transform(terms(F.col(text)), slot)).alias("slot"))
    total = docs.agg(F.count("*")).scalar()
    idf = F.log(total / F.col("count"))
    in_band = found.groupBy("slot").count().where(idf.between(least_idf, most_idf))
    return bitmap(in_band.select(F.col("slot").cast("long").alias("slot")), TERM_BITS)


def fingerprint(text: Column, lexicon: Column) -> Column:
    """`level:hashes;hashes`: one hash for each subset of the lexicon at that level, then at the next thinner one."""

    def hashes(kept: Column) -> Column:
        def one(subset: Column) -> Column:
            own = F.filter(kept, lambda t: F.shiftright(t, 24).bitwiseAND(F.lit(SUBSETS - 1)) == subset)
            code = lambda o: F.when(F.size(o) > 0, F.substring(F.hex(F.xxhash64(o)), -8, 8)).otherwise("")
            return let(own, code)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one), ",")

    def thinned(found: Column, level: Column) -> Column:
        """Terms whose hash has `level` zero bits from bit 32 on."""
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1
        return let(mask, lambda m: F.filter(found, lambda t: F.shiftright(t, 32).bitwiseAND(m) == 0))

    def whole(found: Column) -> Column:
        level = F.greatest(F.lit(0), F.floor(F.log2(F.size(found) / KEPT_TERMS)).cast("int"))

        def at(level: Column) -> Column:
            dense = thinned(found, level)
            return let(dense, lambda d: F.concat(level.cast("string"), F.lit(":"), hashes(d), F.lit(";"), let(thinned(d, level + 1), hashes)))

        return F.when(F.size(found) > 0, let(level, at)).otherwise("")

    def chosen(every: Column) -> Column:
        in_lexicon = F.filter(every, lambda t: in_bitmap(lexicon, t, TERM_BITS))
        return let(in_lexicon, lambda i: F.sort_array(F.when(F.size(i) > 0, i).otherwise(every)))

    return let(let(terms(text), chosen), whole)


def add_fingerprint(docs: DataFrame, lexicon: Column, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents with the fingerprint of their column `text` as a further column `name`."""
    # Array functions take no scalar subquery as written; the optimizer puts it there in place of the column.
    held = f"lexicon of {name}"
    return docs.withColumn(held, lexicon).withColumn(name, fingerprint(F.col(text), F.col(held))).drop(held)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: twice the subsets with equal hashes over all subsets in use. Equal fingerprints give 1."""

    def compare(x: Column, y: Column) -> Column:
        used = lambda h: F.size(F.filter(h, lambda v: v != ""))
        equal = F.size(F.filter(F.zip_with(x, y, lambda v, w: (v == w) & (v != "")), lambda same: same))
        both = used(x) + used(y)
        return F.when(both > 0, 2.0 * equal / both).otherwise(0.0)

    level = lambda f: F.substring_index(f, ":", 1).cast("int")
    dense = lambda f: F.split(F.substring_index(F.substring_index(f, ":", -1), ";", 1), ",", -1)
    thin = lambda f: F.split(F.substring_index(f, ";", -1), ",", -1)
    apart = level(a) - level(b)
    return (
        F.when(a == b, 1.0)
        .when((a == "") | (b == ""), 0.0)
        .when(apart == 0, compare(F.concat(dense(a), thin(a)), F.concat(dense(b), thin(b))))
        .when(apart == 1, compare(dense(a), thin(b)))
        .when(apart == -1, compare(thin(a), dense(b)))
        .otherwise(0.0)
    )


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, fingerprint, and the text and fingerprint of the next document by id; the first follows the last.

    Ids are cut into blocks of neighbours. The first document of each block is
    also put at the end of the block before, so one shuffle brings all pairs together.
    """
    ids = docs.select("doc_id")
    blocks = min(MOST_BLOCKS, 1 + ids.count() // DOCUMENTS_PER_BLOCK)
    cuts = ids.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.0], 10_000)).first()[0] or []
    bounds = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts)))) if blocks > 1 else F.array().cast("array<long>")
    block = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    firsts = [r["id"] for r in ids.groupBy(block.alias("b")).agg(F.min("doc_id").alias("id")).orderBy("b").collect()]
    numbers = [r["b"] for r in ids.where(F.col("doc_id").isin(firsts)).select("doc_id", block.alias("b")).orderBy("b").collect()]
    before = dict(zip(firsts, numbers[-1:] + numbers[:-1]))
    rows = docs.withColumn("block", block).withColumn("extra", F.lit(0))
    previous = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)).cast("map<bigint,int>")
    heads = docs.where(F.col("doc_id").isin(firsts)).withColumn("block", previous[F.col("doc_id")]).withColumn("extra", F.lit(1))
    order = Window.partitionBy("block").orderBy("extra", "doc_id")
    pairs = rows.unionByName(heads).select(
        "*", F.lead("text").over(order).alias("next_text"), F.lead("fingerprint").over(order).alias("next_fingerprint")
    )
    return pairs.where("extra = 0")
