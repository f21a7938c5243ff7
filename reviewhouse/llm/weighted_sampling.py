"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms (its words and how often each occurs). For every sample, each term draws gamma and
uniform variates from a hash of the term and the sample's number, so equal terms draw alike in all
texts; the term with the smallest resulting value is sampled. Two texts have equal samples with a
probability equal to their generalised Jaccard similarity, sum of the smaller over sum of the larger weights.

With r = -ln(u1 u2) and c = -ln(u3 u4), both Gamma(2, 1), and b = ln(u2) / ln(u1 u2), which is uniform and independent of r, the
value of a term of weight w is c exp(-r (t - b + 1)) for t = floor(ln(w) / r + b), or c u1 (u1 u2)^t.
The value names the sampled term and its t, so comparing the smallest values compares the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled_value(term: Column, weight: Column, sample: int) -> Column:
    """The value of a term (a 64-bit hash) with a positive whole weight in one sample."""
    def uniform(hashed: Column) -> Column:
        return (hashed + 0.5) / float(1 << 32)

    first, second = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    u1, u2, u3, u4 = (uniform(part) for h in (first, second)
                      for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF))))
    single = -F.log(u3 * u4) * u1
    steps = F.floor((F.log(weight) - F.log(u2)) / -F.log(u1 * u2))
    return F.when(weight == 1, single).otherwise(single * F.pow(u1 * u2, steps))


def weighted_samples(texts: DataFrame, keys: list[str], samples: int = 64) -> DataFrame:
    """One row per ``keys`` with ``samples``, an array of bigints, for ``texts`` (keys and text).

    Words are runs of other characters than white space, in lower case. Texts without words (NULL ones
    too) share one fingerprint. Rows with equal keys are taken as parts of one text. If ``texts`` is
    partitioned by a key already, no word is shuffled.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"\s+"), lambda w: w != "")
    terms = (texts.select(*keys, F.explode_outer(words).alias("word"))
             .select(*keys, F.xxhash64(F.coalesce("word", F.lit(""))).alias("term"))
             .groupBy(*keys, "term").agg(F.count("*").alias("weight")))
    smallest = [F.min(sampled_value(F.col("term"), F.col("weight"), k)).alias(f"s{k}") for k in range(samples)]
    return terms.groupBy(*keys).agg(*smallest).select(
        *keys, F.array(*[F.xxhash64(f"s{k}").bitwiseAND(F.lit(0xFFFF)) for k in range(samples)]).alias("samples"))


def fingerprint(samples: Column) -> Column:
    """Samples as one string of four hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda s: F.lower(F.lpad(F.hex(s), 4, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(a)
