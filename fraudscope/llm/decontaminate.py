"""Benchmark passages inside documents, found by SimHash and verified exactly.

A passage can only be similar to a benchmark item if it shares word n-grams with it. A
filter of fixed size over the items' n-grams therefore leaves the few documents
and positions worth a look, whatever the number of documents. There, windows of the
items' lengths are cut out and fingerprinted with SimHash. Fingerprints are indexed in
one more block of bits than the largest accepted Hamming distance, so any two within
it agree in at least one block. Candidates are verified by the weighted Jaccard
similarity of their n-grams, repeats counted.

All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import stored

#: 64-bit words of the n-gram filter, and the bits that each n-gram sets in it.
FILTER_WORDS = 1 << 13
FILTER_PROBES = 4

#: Largest Hamming distance of 64-bit fingerprints that is looked at. Of two passages whose similarity is just
#: enough, about 10 bits differ, with a standard deviation of 3; of unrelated ones 32.
RADIUS = 24
_CUTS = [64 * b // (RADIUS + 1) for b in range(RADIUS + 2)]

_BLANKS = r"' \t\n\u000B\u000C\r'"
_SPACES = r"'[ \\t\\n\\x0B\\f\\r]+'"


def _let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to ``value``, which is then computed once per row.

    The optimiser copies a column's expression to every place that uses it, also
    into lambdas that run once per element; a bound value stays as it is.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _words(text: str) -> str:
    return f"split(trim(both {_BLANKS} from lower({text})), {_SPACES})"


def _ngrams(words: str, ngram: int, whole: bool = True) -> str:
    """SQL for the hashes of all n-grams of a bound array of words; with ``whole`` a shorter one is a single n-gram."""
    # A null past the end leaves the hash as it is.
    picks = ", ".join(f"get({words}, i + {k})" if whole else f"{words}[i + {k}]" for k in range(ngram))
    short = "array(0)" if whole else "array()"
    return f"transform(if(size({words}) >= {ngram}, sequence(0, size({words}) - {ngram}), {short}), i -> xxhash64({picks}))"


def _counted(ngrams: str) -> str:
    """Each n-gram with its number of occurrences so far, so that sets of them compare as weighted sets."""
    return f"transform({ngrams}, (h, j) -> named_struct('h', h, 'n', size(filter(slice({ngrams}, 1, j), x -> x = h))))"


def _bit(h: str, probe: int) -> tuple[str, str]:
    """The filter word and bit that the given probe of a hash uses."""
    word = f"cast((shiftrightunsigned({h}, {probe * 13}) & {FILTER_WORDS - 1}) as int)"
    return word, f"cast((shiftrightunsigned({h}, {probe * 3 + 40 if probe else 52}) & 63) as int)"


def _filter_bits(grams: DataFrame) -> DataFrame:
    """One row with the array ``bits``: the filter over the column ``h``."""
    probes = F.array(*[F.struct(F.expr(_bit("h", p)[0]).alias("word"), F.expr(_bit("h", p)[1]).alias("bit")) for p in range(FILTER_PROBES)])
    words = grams.select(F.explode(probes).alias("p")).groupBy("p.word").agg(
        F.bit_or(F.expr("shiftleft(1L, p.bit)")).alias("bits"))
    every = grams.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"))
    filled = every.join(words, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
    return filled.agg(F.expr("transform(array_sort(collect_list(w)), w -> w.bits)").alias("bits"))


def _fingerprint(words: str) -> str:
    """SQL for the SimHash of a bound array of words: each bit is what the hashes of most words have there."""
    bit = "if(2 * size(filter(hs, h -> getbit(h, b) = 1)) > size(hs), shiftleft(1L, b), 0L)"
    return _let(f"transform({words}, w -> xxhash64(w))", "hs", f"aggregate(sequence(0, 63), 0L, (found, b) -> found | {bit})")


def _block(value: str, b: int) -> str:
    """SQL for the given block of bits of a fingerprint."""
    return f"shiftrightunsigned({value}, {_CUTS[b]}) & {(1 << _CUTS[b + 1] - _CUTS[b]) - 1}"


def near_fingerprints(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of both whose ``length`` is equal and whose fingerprints, ``print`` and ``item_print``, lie within ``RADIUS``.

    A pair that agrees in several blocks is taken at the first of them.
    """
    indexed = lambda df, name: df.select("*", F.posexplode(F.array(*[F.expr(_block(name, b)) for b in range(RADIUS + 1)])).alias("block", "value"))
    differ = "(print ^ item_print)"
    first = "case " + " ".join(f"when {_block(differ, b)} = 0 then {b}" for b in range(RADIUS + 1)) + " end"
    pairs = indexed(left, "print").join(indexed(right, "item_print"), ["length", "block", "value"])
    return pairs.where(f"bit_count({differ}) <= {RADIUS} and block = {first}").drop("block", "value")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", ngram: int = 5, similarity: float = 0.75,
) -> DataFrame:
    """Per contaminated document and benchmark item ``(id_col, item_col, start, similarity)``.

    ``start`` is the word at which the document's most similar window begins (from 0), one
    of equally similar ones, and ``similarity`` its weighted Jaccard similarity to the
    item on word ``ngram``s. An item with fewer words is one n-gram, found where all its
    words stand in a row. Documents without such a window have no row, as have null and
    empty texts; null and empty items are found nowhere. Repeated ids count as one document.
    """
    items = stored(
        benchmark.select(F.col(item_col).alias("item"), F.expr(_words(item_text_col)).alias("words"))
        .dropDuplicates().where("words[0] <> ''")
        .select("item", "words", F.size("words").alias("length"), F.expr(_let("words", "w", _ngrams("w", ngram))).alias("grams")), "benchmark-items")
    at = items.select("item", "length", F.posexplode("grams").alias("offset", "h"))
    bits = stored(_filter_bits(at.select("h")), "benchmark-filter")
    short = [r.length for r in items.where(F.col("length") < ngram).select("length").distinct().collect()]  # fewer than ngram

    tests = " and ".join(f"(shiftrightunsigned(bits[{w}], {b}) & 1) = 1" for w, b in (_bit("g", p) for p in range(FILTER_PROBES)))
    hits = [f"filter(transform({_ngrams('w', n, whole=False)}, (g, k) -> if({tests}, named_struct('place', k, 'h', g), null)), x -> x is not null)" for n in (ngram, *short)]
    kept = _let(_words("text"), "w", _let(f"concat({', '.join(hits)})", "hits", "filter(array(named_struct('words', w, 'hits', hits)), r -> size(r.hits) > 0)"))
    found = stored(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), bits.scalar().alias("bits"))
        .select("doc", F.explode(F.expr(kept)).alias("r")).select("doc", "r.words", "r.hits"), "benchmark-hits")

    shared = found.select("doc", F.explode("hits").alias("hit")).select("doc", "hit.place", "hit.h").join(at, "h")
    # Similar n-gram sets have at least this part of the item's n-grams in common.
    near = (
        shared.select("doc", "item", "length", "offset").distinct().groupBy("doc", "item", "length").count()
        .where(F.col("count") >= similarity * F.greatest(F.col("length") - ngram + 1, F.lit(1)) - 1e-6))
    spots = (
        shared.join(near.select("doc", "item"), ["doc", "item"], "left_semi")
        .select("doc", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct()
    )
    windows = stored(
        found.select("doc", "words").join(spots, "doc")
        .select("doc", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
        .select(
            "doc", "start", "length", F.expr(_let("words", "w", _fingerprint("w"))).alias("print"),
            F.expr(_let("words", "w", _let(_ngrams("w", ngram), "g", _counted("g")))).alias("grams")), "benchmark-windows")
    theirs = stored(
        items.select("item", "length", F.expr(_let("words", "w", _fingerprint("w"))).alias("item_print"), F.expr(_let("grams", "g", _counted("g"))).alias("theirs")),
        "benchmark-fingerprints")

    both = F.size(F.array_intersect("grams", "theirs"))
    pairs = (
        near_fingerprints(windows.select("doc", "start", "length", "print"), theirs.drop("theirs"))
        .select("doc", "start", "length", "item").join(windows.drop("print"), ["doc", "start", "length"]).join(theirs.select("item", "theirs"), "item")
        .select("doc", "start", "item", (both / (F.size("grams") + F.size("theirs") - both)).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = pairs.groupBy("doc", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), (-F.col("best.col2")).alias("start"), F.col("best.similarity").alias("similarity"))
