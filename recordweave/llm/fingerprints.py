"""Document fingerprints by one-permutation MinHash, as built-in SQL functions only.

The shingles of a text are hashed once and dealt into bins, each of which keeps
its smallest hash.  An empty bin copies the bin that its own random probes meet
first (optimal densification), so sparse texts stay comparable.  The low four
bits of each bin, one hexadecimal digit, make the fingerprint; two fingerprints
agree by chance in a sixteenth of the places, which the likeness corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.tables import read

BINS, PROBES, WORDS = 128, 12, 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column, words: int) -> Column:
    """Hashes of every run of ``words`` words; a shorter text is one run, an empty one too."""
    found = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " ")), " ")
    hashes = F.transform(found, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        last = F.greatest(F.size(h) - words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]))

    return _let(hashes, runs)


def fingerprint(text: Column, words: int = WORDS, bins: int = BINS) -> Column:
    """The fingerprint of a whole text: ``bins`` hexadecimal digits; null counts as empty."""
    shift = 64 - (bins.bit_length() - 1)
    bin_of = lambda h: F.shiftrightunsigned(h, shift).cast("int")
    # In the order of bins, the first hash of each is the smallest.
    ordered = F.array_sort(F.array_distinct(_shingles(text, words)))
    firsts = _let(ordered, lambda hs: F.filter(hs, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hs, i - 1)))))
    filled = _let(firsts, lambda hs: F.map_from_arrays(F.transform(hs, bin_of), hs))
    every = F.sequence(F.lit(0), F.lit(bins - 1))

    def digits(held: Column) -> Column:
        def digit(i: Column) -> Column:
            probes = [F.get(held, F.pmod(F.hash(i, F.lit(n)), F.lit(bins))) for n in range(PROBES)]
            # In texts with few filled bins all probes may miss; then the first in a random order counts.
            rest = F.array_min(F.transform(F.filter(held, lambda h: h.isNotNull()), lambda h: F.struct(F.hash(i, bin_of(h)), h.alias("h"))))["h"]
            value = F.coalesce(F.get(held, i), *probes, rest)
            # Hashed with its bin, a value that fills several bins agrees by chance in each of them separately.
            return F.lower(F.hex(F.xxhash64(value, i).bitwiseAND(F.lit(15).cast("long"))))
        return F.array_join(F.transform(every, digit), "")

    bins_of = _let(filled, lambda m: F.transform(every, lambda i: F.try_element_at(m, i)))
    return _let(bins_of, digits)


def likeness(a: Column, b: Column, bins: int = BINS) -> Column:
    """Estimated Jaccard similarity of two texts from their fingerprints, from 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(bins))
    same = F.size(F.filter(places, lambda i: a.substr(i, F.lit(1)) == b.substr(i, F.lit(1)))) / bins
    return F.greatest(F.lit(0.0), (same - 1 / 16) / (1 - 1 / 16))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` of the whole ``text``; equal texts have equal ones."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """The fingerprint of every document."""
    return fingerprints(read(spark, location, "documents")).select("doc_id", "fingerprint")
