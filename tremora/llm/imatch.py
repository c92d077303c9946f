"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms with mid-range inverse document frequency (IDF). A text's signature
is the hash of its sorted, distinct lexicon terms, so it is robust to changes in word order, case,
stop words and typos. Any other edit changes it, so the terms are also hashed within random subsets
of the lexicon, and an edit affects only some of these. Subset sizes decrease geometrically, so a
text of any length has some subsets with just a few terms, and the fraction of matching subsets
falls smoothly as two texts diverge.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.expressions import hex_digits, let, null_to_empty
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize

SUBSETS = 72
SUBSETS_PER_HALVING = 6


def extract_terms(text: str | Column) -> Column:
    """Return the distinct lowercased alphanumeric terms of ``text`` as 63-bit hashes."""
    words = F.array_remove(
        F.split(F.lower(null_to_empty(text)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    return F.array_distinct(
        F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 1))
    )


def build_lexicon(
    df: DataFrame, min_idf: float = 1.0, max_idf: float = 10.0
) -> DataFrame:
    """Return each ``term`` whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ln(total rows / rows containing the term), counting duplicate rows. The lexicon does not
    grow with the corpus: its size is at most e ** ``max_idf`` times the mean terms per text.
    """
    n_docs = df.count()
    doc_freq_df = (
        df.select(F.explode(extract_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    in_idf_range = F.col("count").between(
        n_docs * math.exp(-max_idf), n_docs * math.exp(-min_idf)
    )
    return materialize(doc_freq_df.filter(in_idf_range).select("term"))


def compute_fingerprints(
    df: DataFrame, lexicon_df: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the ``fingerprint`` column and drop ``text``.

    A fingerprint is a 16-digit hex signature followed by a dash-separated entry (index and hash)
    for each subset in which the text has a term. Texts with no lexicon terms fall back to a hash
    of their exact content to avoid colliding. Null text is treated as empty.

    Rows are deduplicated on ``keys`` (which may be null) and text. Each aggregation group holds
    one text's terms, and input already partitioned by a key is not shuffled again.
    """
    key_cols = [F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)]
    terms_df = df.select(
        *key_cols,
        F.xxhash64(null_to_empty("text")).alias("content"),
        F.struct("*")
        .withField("fingerprint", F.lit(""))
        .dropFields("text")
        .alias("row"),
        extract_terms("text").alias("terms"),
    )
    group_cols = terms_df.columns[:-2]
    # Keep the other columns and the full term list only on each text's first exploded row.
    exploded_df = terms_df.selectExpr(
        "*", "posexplode_outer(terms) AS (n, term)"
    ).selectExpr(
        *group_cols,
        "term",
        "if(n > 0, NULL, row) AS row",
        "if(n > 0, NULL, terms) AS terms",
    )
    # The aggregation sorts all rows in a task. Most of a text's distinct terms are in the lexicon,
    # so collect only the rest (stop words and rare terms) and subtract them from the full list.
    lexicon_terms = F.array_except(F.first("terms", True), F.collect_set("dropped"))
    grouped_df = (
        join_lookup(
            exploded_df, lexicon_df.selectExpr("term", "term AS kept"), ["term"], "left"
        )
        .filter("kept IS NULL OR row IS NOT NULL")
        .withColumn("dropped", F.expr("if(kept IS NULL, term, NULL)"))
        .groupBy(*group_cols)
        .agg(
            F.first("row", True).alias("row"),
            F.sort_array(lexicon_terms).alias("terms"),
        )
    )
    signature = F.when(F.size("terms") > 0, F.xxhash64("terms")).otherwise(
        F.col("content")
    )
    fingerprint = F.concat_ws(
        "-", hex_digits(signature), _subset_hashes(F.col("terms"))
    )
    overrides = dict(zip(keys, group_cols), fingerprint=fingerprint)
    columns = terms_df.schema["row"].dataType.names
    return grouped_df.select(
        *(overrides.get(c, F.col("row")[c]) for c in columns)
    ).toDF(*columns)


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of subsets with matching hashes, out of those in either fingerprint.

    The result is 1 for equal fingerprints, and null if either is null.
    """
    left, right = (F.split(fingerprint, "-") for fingerprint in (left, right))
    l_hashes, r_hashes = (F.slice(parts, 2, SUBSETS) for parts in (left, right))
    subsets = F.array_distinct(
        F.transform(F.concat(l_hashes, r_hashes), lambda h: h.substr(1, 2))
    )
    score = F.array_size(F.array_intersect(l_hashes, r_hashes)) / F.greatest(
        F.size(subsets), F.lit(1)
    )
    return F.when(left == right, 1.0).otherwise(score)


def _subset_index(term: Column) -> Column:
    halvings = -F.log2((term + 1.0) / 2.0**63)
    return F.least(F.floor(halvings * SUBSETS_PER_HALVING), F.lit(SUBSETS - 1))


def _subset_hashes(sorted_terms: Column) -> Column:
    """Return the hex-encoded index and hash of each non-empty subset.

    Each subset is a hash range, so its terms are contiguous in ``sorted_terms``.
    """

    def hash_runs(subsets: Column, starts: Column) -> Column:
        def hash_run(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(subsets))
            run_terms = F.slice(sorted_terms, start + 1, end - start)
            return F.concat(
                hex_digits(subsets[start], 2), hex_digits(F.xxhash64(run_terms), 8)
            )

        return F.transform(starts, hash_run)

    def hash_subsets(subsets: Column) -> Column:
        offsets = F.transform(
            subsets, lambda s, i: F.when(~s.eqNullSafe(F.get(subsets, i - 1)), i)
        )
        return let(F.array_compact(offsets), lambda starts: hash_runs(subsets, starts))

    return let(F.transform(sorted_terms, _subset_index), hash_subsets)
