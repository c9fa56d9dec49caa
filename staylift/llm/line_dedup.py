"""Fuzzy line deduplication with MinHash LSH, using only built-in DataFrame functions.

Each distinct line gets a MinHash signature over its character shingles. Lines that share an LSH band
become candidate pairs, which are verified by exact Jaccard similarity and grouped into connected
components with union-find. Only the first line of each component, in corpus order, is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from staylift.llm.support.components import (
    filter_unconnected_pairs,
    union_components,
    with_root,
)
from staylift.llm.support.documents import (
    WHITE_SPACE,
    document_key,
    to_keyed_rows,
    evaluate_once,
)
from staylift.llm.support.linking import (
    link_to_leaders,
    partner_tiles,
    find_shared_buckets,
    stray_tiles,
    verify_candidate_pairs,
    with_member_buckets,
)
from staylift.llm.support.scratch import Store, scratch_tables
from staylift.llm.support.skew import salted_join
from staylift.session import materialize

# Shingle lines as fixed-width UTF-32, so the n-th character can be located without a scan.
_ENCODING, _CHARACTER_BYTES = "UTF-32", 4
_SHINGLES_PER_ROW = 4
_BITMAP_WORDS, _WORDS_PER_FOLD = 64, 8


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity over character shingles, with LSH banding for candidate generation.

    Two long lines of similarity ``s`` share a band with probability ``1 - (1 - s ** rows) ** bands``. By default
    that is 99.5% at the threshold, and 99.998% at 0.9. Recall at the threshold is slightly higher for short lines.
    """

    threshold: float = 0.8
    shingle_length: int = 8
    bands: int = 10
    rows: int = 4

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Return the occurrence count (``copies``) and LSH band ``keys`` for each distinct ``digest``.

        Uses one permutation hashing (Li et al., 2012): each shingle is hashed once and assigned to a single bin.
        Each row holds a small chunk of shingles, and the ``touched`` bitmask lets the aggregate skip unused bins.
        """
        width = self.shingle_length * _CHARACTER_BYTES
        step = _CHARACTER_BYTES
        n_bins = self.bands * self.rows
        encoded = _with_columns_evaluated_once(
            lines, line=col("digest"), wide=encode("text", _ENCODING)
        )
        chunks = encoded.withColumn("last", self._last_start(col("wide"))).withColumn(
            "first", explode(sequence(lit(1), "last", lit(_SHINGLES_PER_ROW * step)))
        )
        shingle_indices = range(_SHINGLES_PER_ROW)
        hash_exprs = (
            f"xxhash64(substring(wide, least(first + {i * step}, last), {width})) AS h{i}"
            for i in shingle_indices
        )
        bin_exprs = (
            f"int(((h{i} & {2**32 - 1}) * {n_bins}) >> 32) AS b{i}"
            for i in shingle_indices
        )
        bin_mask = " | ".join(f"shiftleft(1L, b{i})" for i in shingle_indices)

        def aggregate_bin_min(bin_index: int) -> Column:
            values = ", ".join(
                f"if(b{i} = {bin_index}, v{i}, {2**31 - 1})" for i in shingle_indices
            )
            min_hash = expr(
                f"min(least({values})) FILTER (WHERE (touched & shiftleft(1L, {bin_index})) != 0)"
            )
            # Bins that are 64 apart share a bit of `touched`, so a bin can be empty even when its bit is set.
            return (
                nullif(min_hash, lit(2**31 - 1)) if n_bins > 64 else min_hash
            ).alias(f"m{bin_index}")

        return (
            chunks.selectExpr("line.*", "first", *hash_exprs)
            .selectExpr(
                "low",
                "high",
                "first",
                *bin_exprs,
                *(f"int(h{i} >> 32) AS v{i}" for i in shingle_indices),
            )
            .withColumn("touched", expr(bin_mask))
            .groupBy("low", "high")
            .agg(
                expr("count(*) FILTER (WHERE first = 1)").alias("copies"),
                *map(aggregate_bin_min, range(n_bins)),
            )
            .select(
                struct("low", "high").alias("digest"),
                "copies",
                self._band_keys().alias("keys"),
            )
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs where the exact Jaccard similarity of ``left_text`` and ``right_text`` meets the threshold."""
        shingle_cols = {
            f"{side}_shingles": self._shingles(f"{side}_text")
            for side in ("left", "right")
        }
        jaccard = size(array_intersect(*shingle_cols)) / size(
            array_union(*shingle_cols)
        )
        return (
            _with_columns_evaluated_once(pairs, **shingle_cols)
            .filter(jaccard >= self.threshold)
            .drop(*shingle_cols)
        )

    def bitmaps(self, items: DataFrame) -> DataFrame:
        """Return, per ``id``, the distinct shingle count (``elements``) and a ``bitmap`` XORing one bit per shingle."""
        hashes = items.select(
            "id", explode_outer(array_distinct(self._shingles("text"))).alias("hash")
        )
        bits = hashes.selectExpr(
            "id",
            f"(hash >> 6) & {_BITMAP_WORDS - 1} AS word",
            "1L << int(hash & 63) AS flip",
        )
        words = (
            expr(f"coalesce(bit_xor(flip) FILTER (WHERE word = {word}), 0)")
            for word in range(_BITMAP_WORDS)
        )
        return bits.groupBy("id").agg(
            count("*").alias("elements"), array(*words).alias("bitmap")
        )

    def tolerance(self, left_size: Column, right_size: Column) -> Column:
        """Return an upper bound on the symmetric difference of shingle sets of these sizes that meet the threshold."""
        return ceil(
            (left_size + right_size) * (1 - self.threshold) / (1 + self.threshold)
        )

    def _band_keys(self) -> Column:
        """Densify the signature and hash each band to a bucket key.

        An empty bin takes the value of the first non-empty bin in a fixed probe order, which preserves the
        collision probability (Shrivastava, 2017).
        """
        n_bins = self.bands * self.rows
        offsets = [
            0,
            *sorted(
                range(1, n_bins),
                key=lambda offset: sha256(str(offset).encode()).digest(),
            ),
        ]
        densified = (
            f"coalesce({', '.join(f'm{(i + offset) % n_bins}' for offset in offsets)})"
            for i in range(n_bins)
        )
        keys = (
            f"xxhash64({band}, {', '.join(rows)})"
            for band, rows in enumerate(batched(densified, self.rows))
        )
        return array(*map(expr, keys))

    def _last_start(self, encoded: Column) -> Column:
        return greatest(
            length(encoded) - self.shingle_length * _CHARACTER_BYTES + 1, lit(1)
        )

    def _shingles(self, text_col: str) -> Column:
        """Return an array with the 64-bit hash of each shingle."""
        width = self.shingle_length * _CHARACTER_BYTES

        def hash_shingles(encoded: Column) -> Column:
            starts = sequence(lit(1), self._last_start(encoded), lit(_CHARACTER_BYTES))
            return transform(
                starts, lambda start: xxhash64(substring(encoded, start, width))
            )

        return evaluate_once(encode(text_col, _ENCODING), hash_shingles)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line anywhere in the corpus.

    Returns one row per input row: ``doc_id``, the remaining ``text`` and ``removed_lines`` (zero-based line
    numbers). Lines are ordered by ``doc_id``, then line number. Text is split on line feeds, and lines are
    trimmed for comparison only, so retained lines keep their original whitespace.

    Blank lines are always kept, and a line shorter than a shingle matches only exact duplicates. Null or empty
    text is unchanged, and lines are always compared in full. A null id sorts last. Rows with the same id and text
    are treated as one document, and each gets its result. Other columns are ignored, and empty input returns no rows.
    """
    return _with_deduplicated_text(docs, similarity).select(
        "key.doc_id", "text", "removed_lines"
    )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, preserving other columns and dropping documents that become blank."""
    # The generator blocks predicate pushdown. If pushed down, the filter would rebuild each text several times.
    cleaned = _with_deduplicated_text(docs, similarity).withColumn(
        "text", explode(array("text"))
    )
    retained = cleaned.filter(
        (size("removed_lines") == 0) | (_trim_whitespace(col("text")) != "")
    )
    return retained.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def _with_deduplicated_text(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = col("document.text")
    removed = col("removed_lines")
    cleaned_text = when(removed.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), rebuild_text)
    )
    joined = to_keyed_rows(docs).join(
        _find_duplicate_lines(docs, similarity).hint("shuffle_hash"), "key", "left"
    )
    return joined.withColumns(
        {"text": cleaned_text, "removed_lines": coalesce(removed, array())}
    )


def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``key`` and ``removed_lines`` for each document that has lines to remove."""
    lines = _explode_lines(docs)
    with scratch_tables(docs.sparkSession, "line-dedup") as store:
        signatures = store(
            similarity.signatures(lines).withColumn("id", monotonically_increasing_id())
        )
        candidates = signatures.drop("keys").join(
            find_shared_buckets(signatures, store).hint("shuffle_hash"), "id", "left"
        )
        candidates = store(
            candidates.filter((col("copies") > 1) | col("buckets").isNotNull())
        )
        occurrences = salted_join(
            lines,
            candidates.drop("buckets"),
            "digest",
            spread="place",
            sizes="copies",
            narrow=True,
        )
        occurrences = store(occurrences.select("id", "place", "text"))
        texts = occurrences.select("id", "text").distinct()
        items = store(
            candidates.filter(col("buckets").isNotNull())
            .select("id", "buckets")
            .join(texts, "id")
        )
        forest = _connected_components(items, similarity, store)

        first_position = F.min("place").alias("place")
        retained = (
            with_root(occurrences.groupBy("id").agg(first_position), forest)
            .groupBy("root")
            .agg(first_position)
        )
        removed = (
            occurrences.select("place")
            .distinct()
            .join(retained, "place", "left_anti")
            .select("place.*")
        )
        return materialize(
            removed.groupBy("key").agg(
                sort_array(collect_list("number")).alias("removed_lines")
            )
        )


def _connected_components(
    items: DataFrame, similarity: LineSimilarity, store: Store
) -> DataFrame:
    """Build the union-find forest of similar lines.

    Between any two components, the closest candidate pair is verified first, and the others only if it fails.
    """
    forest, unresolved = link_to_leaders(items, similarity.verify, store)
    candidate_pairs = store(_find_candidate_pairs(unresolved, items, similarity, store))
    root_cols = ("left_root", "right_root")
    closest_pair = min_by(struct("left", "right"), "gap")
    best_pairs = store(
        candidate_pairs.groupBy(*root_cols)
        .agg(closest_pair.alias("pair"))
        .select(*root_cols, "pair.*")
    )
    if best_pairs.isEmpty():
        return forest
    forest = union_components(
        forest, verify_candidate_pairs(best_pairs, items, similarity.verify), store
    )
    remaining = store(
        filter_unconnected_pairs(
            candidate_pairs.join(best_pairs, ["left", "right"], "left_anti"), forest
        )
    )
    return (
        forest
        if remaining.isEmpty()
        else union_components(
            forest, verify_candidate_pairs(remaining, items, similarity.verify), store
        )
    )


def _find_candidate_pairs(
    members: DataFrame, items: DataFrame, similarity: LineSimilarity, store: Store
) -> DataFrame:
    """Return the distinct pairs that share a bucket, belong to different components and pass the bitmap filter.

    ``gap``, the Hamming distance between the bitmaps, is a lower bound on the number of differing shingles
    (Sandes et al., 2020). It is checked in the join condition, so rejected pairs are never materialized. Bitmaps
    XOR-folded to a few words give a lower bound on ``gap`` that prunes most pairs of short lines early.
    """
    bitmaps = store(
        similarity.bitmaps(items.select("id", "text").join(members, "id", "left_semi"))
    )
    words = {f"w{word}": f"bitmap[{word}]" for word in range(_BITMAP_WORDS)}
    folds = {
        f"f{fold}": " ^ ".join(chunk)
        for fold, chunk in enumerate(batched(words.values(), _WORDS_PER_FOLD))
    }
    bitmap_exprs = (f"{value} AS {name}" for name, value in (words | folds).items())
    members = with_member_buckets(members).join(
        bitmaps.selectExpr("id", "elements", *bitmap_exprs), "id"
    )

    left_df, right_df = (
        members.withColumn("tile", explode(tile_fn()))
        for tile_fn in (stray_tiles, partner_tiles)
    )
    hamming, folded_hamming = (
        expr(" + ".join(f"bit_count(a.{name} ^ b.{name})" for name in names))
        for names in (words, folds)
    )
    tolerance = similarity.tolerance(col("a.elements"), col("b.elements"))
    return (
        left_df.alias("a")
        .join(right_df.alias("b"), ["bucket", "tile"])
        .filter("a.root != b.root AND (b.root = b.main OR a.root < b.root)")
        .filter(expr("abs(a.elements - b.elements)") <= tolerance)
        .filter((folded_hamming <= tolerance) & (hamming <= tolerance))
        .filter("bucket = array_min(array_intersect(a.buckets, b.buckets))")
        .select("a.id", "b.id", "a.root", "b.root", hamming)
        .toDF("left", "right", "left_root", "right_root", "gap")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the position (``place``), trimmed ``text`` and 128-bit ``digest`` of each non-blank line."""
    keyed = docs.select(document_key(), "text")
    exploded = keyed.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = exploded.select(
        struct("key", "number").alias("place"),
        _trim_whitespace(col("line")).alias("text"),
    )
    digest = struct(
        xxhash64("text").alias("low"), xxhash64(lit(1), "text").alias("high")
    )
    return lines.filter(col("text") != "").withColumn("digest", digest)


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters and loops do not re-evaluate them."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def _trim_whitespace(text: Column) -> Column:
    """Trim only text that starts or ends with whitespace, because Spark's trim scans the whole string."""
    is_padded = reduce(
        or_, (text.startswith(char) | text.endswith(char) for char in WHITE_SPACE)
    )
    return when(is_padded, btrim(text, lit(WHITE_SPACE))).otherwise(text)
