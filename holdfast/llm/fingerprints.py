"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kołcz et al. 2004), using the DataFrame API.

Very common and very rare terms are poor indicators of duplication, so the lexicon only contains terms within an IDF
band. A document's signature is the hash of its sorted distinct lexicon terms. Changing a single lexicon term changes
that signature, so additional signatures are computed over random subsets of the lexicon. Smaller subsets tolerate
larger edits.

The IDF band can exclude most of a document's terms: a large near-duplicate cluster makes its own terms too common, and
the terms of a low-resource language are all too rare. These documents also use the secondary lexicon, which contains
every term outside the band.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    nullif,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.corpus import deduplicate_by_id, null_to_empty
from holdfast.llm.scratch import materialize
from holdfast.operators.joins import Lookup

# Keep terms that occur in between 1/2,000 and 1/10 of the documents. IDF is ln(document count / document frequency).
IDF_BAND = (math.log(10), math.log(2000))
# Sampling bits per signature. Each bit halves the lexicon; the first signature uses the full lexicon.
SAMPLING_BITS = (0, *sorted(4 * [*range(1, 12)]))
# Minimum number of lexicon terms. With fewer, unrelated documents could get the same signature.
MIN_TERMS = 5
# Minimum fraction of a document's terms in the IDF band. Below this, the in-band terms could all come from an edit.
MIN_COVERAGE = 0.3


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def _subset_signature(terms: Column, n_bits: int, rng: random.Random) -> Column:
    """Hash the term codes that match a random pattern at ``n_bits`` random bit positions, or return null if none do."""
    mask = sum(1 << bit for bit in rng.sample(range(31), n_bits))
    pattern = mask & rng.getrandbits(31)
    signature = xxhash64(F.filter(terms, lambda term: term.bitwiseAND(mask) == pattern))
    return nullif(signature, xxhash64(array().cast("array<int>")))


@dataclass(frozen=True)
class IMatch:
    """An I-Match model with a lexicon fitted on a corpus. Terms are lowercased alphanumeric tokens."""

    lexicon: Lookup
    halvings: Sequence[int] = SAMPLING_BITS
    seed: int = 42

    @classmethod
    def fit(
        cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, **kwargs
    ) -> "IMatch":
        """Build the lexicon from terms whose IDF over all rows of ``docs`` is within ``idf_band`` (inclusive).

        The upper bound limits the lexicon size regardless of corpus size: at most ``exp(upper)`` times the mean number
        of terms per document.
        """
        doc_freqs = (
            docs.select(explode(_distinct_terms(col("text"))).alias("term"))
            .groupBy("term")
            .count()
        )
        idf = log(lit(docs.count()) / col("count"))
        lexicon = doc_freqs.filter(idf.between(idf_band[0] - 1e-9, idf_band[1] + 1e-9))
        return cls(
            Lookup.measured(
                materialize(
                    lexicon.select("term", F.hash("term").alias("code")), "lexicon"
                )
            ),
            **kwargs
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``signatures``: one per lexicon subset, null if the text has no terms in that subset.

        Identical texts get identical signatures. If fewer than ``MIN_TERMS`` terms, or less than ``MIN_COVERAGE`` of
        a text's terms, are in the IDF band, all of its terms are used. If that is still fewer than ``MIN_TERMS``, the
        first signature falls back to the hash of the full text, which only matches exact duplicates.

        Null text is treated as empty, texts are never truncated, other columns are ignored, and empty input returns an
        empty result. See ``deduplicate_by_id`` for how null and duplicate ids are handled.
        """
        texts = deduplicate_by_id(docs.select("doc_id", null_to_empty("text")))
        hashed = texts.select("doc_id", "text", xxhash64("text").alias("whole"))
        terms = hashed.select(
            "doc_id", "whole", explode_outer(_distinct_terms(col("text"))).alias("term")
        )
        secondary_code = when(isnull("code") & isnotnull("term"), F.hash("term"))
        by_doc = self.lexicon.join(terms, ["term"]).groupBy("doc_id", "whole")
        codes = by_doc.agg(
            collect_list("code").alias("primary"),
            collect_list(secondary_code).alias("secondary"),
        )
        all_codes = concat("primary", "secondary")
        is_covered = size("primary") >= greatest(
            lit(MIN_TERMS), MIN_COVERAGE * size(all_codes)
        )
        doc_terms = codes.withColumn(
            "terms", sort_array(when(is_covered, col("primary")).otherwise(all_codes))
        )
        rng = random.Random(self.seed)
        base_signature, *extra_signatures = (
            _subset_signature(col("terms"), n_bits, rng) for n_bits in self.halvings
        )
        base_signature = coalesce(
            when(size("terms") >= MIN_TERMS, base_signature), "whole"
        )
        return doc_terms.select(
            "doc_id", array(base_signature, *extra_signatures).alias("signatures")
        )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring positions where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Format the signatures as a colon-separated hexadecimal string."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":", "")
    )
