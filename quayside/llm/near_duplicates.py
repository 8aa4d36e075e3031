"""Near-duplicate detection using an exact Jaccard similarity join with token-combination prefix filtering.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered by
corpus frequency, and each text is indexed by a prefix of its rarest shingles. Rare shingles are used as
signatures directly; if even those are frequent, pairs or triples from a longer prefix are used. Texts
that share a signature are compared exactly, unless their unique shingles already rule out a match.

Comparisons run in tiles of bounded size and skip texts that are already connected. The first pass
groups each text with a pivot, the most typical text with its most frequent signature, which connects
a cluster of near-duplicates in linear time. The second pass covers every signature that still spans
multiple components, so no connection is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.llm import arrays
from quayside.llm.corpus import (
    text_digest,
    distinct_texts,
    stored,
    select_texts,
    total_bytes,
    clean_text,
)
from quayside.llm.fingerprints import Census
from quayside.llm.shingles import Similarity
from quayside.llm.workers import Columns, map_groups, map_partitions
from quayside.scaling.components import connected_components
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import filter_by_rank_range
from quayside.scaling.sizing import broadcast_if_small

TILE_SHINGLES = 1 << 18

# Work per tile is quadratic, so cap each part at roughly this many texts, however short they are.
_TEXTS_PER_PART = 64

_BYTES_PER_WORD = 6
_SIGNATURE_SCHEMA = "text_id long, typicality double, signatures array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size counts
    as one shingle. A component contains all rows transitively connected by similar texts, and its id is
    their smallest doc_id. ``tile_shingles`` bounds memory per task and does not affect the result.

    Texts that are null or have no words are never matched. Matching uses only the text, so duplicate rows
    share a component, while different texts with the same doc_id may not. Rows with a null doc_id are
    included, and a component containing only such rows has a null id. Long texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    doc_digests = select_texts(docs).select(
        "doc_id", text_digest(F.col("text")).alias("digest")
    )
    groups = _find_text_components(docs, similarity, tile_shingles)
    return lookup_join(doc_digests, groups, ["digest"]).select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component of :func:`near_duplicate_groups`.

    The row with the smallest doc_id is kept. Ties are broken by text digest, then by the other columns.
    """
    groups = _find_text_components(docs, similarity, tile_shingles).where(
        F.col("component_size") > 1
    )
    rows = docs.select(
        F.struct("*").alias("row"), text_digest(clean_text()).alias("digest")
    )
    singletons = lookup_join(
        rows, stored(groups.select("digest")), ["digest"], "left_anti"
    )
    canonical_keys = stored(
        groups.where("leads").select(
            "digest", named_struct(doc_id="component_id").alias("id")
        )
    )
    keyed_rows = rows.withColumn(
        "id", named_struct(doc_id=F.col("row.doc_id").cast("long"))
    )
    canonical_rows = lookup_join(
        keyed_rows, canonical_keys, ["digest", "id"], "left_semi", keys_from=rows
    )
    deduplicated = filter_by_rank_range(
        canonical_rows, ["digest"], [F.sha2(F.to_json("row"), 256)]
    )
    return singletons.select("row.*").union(deduplicated.select("row.*"))


def _find_text_components(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return the component of each text with words, keyed by ``digest``; ``leads`` flags the canonical text."""
    texts = distinct_texts(docs)
    census = Census.sized(
        texts, similarity.hashes, total_bytes(texts) // _BYTES_PER_WORD
    )
    # Only shared shingles can overlap. This bounds the size of a match (reach) and may rule out any match.
    n_shared = F.size("shared").cast("long")
    n_shingles = F.col("n_features")
    max_size = (
        F.call_function(
            "div", (100 + similarity.percent) * n_shared, F.lit(similarity.percent)
        )
        - n_shingles
    )
    can_match = 100 * n_shared >= similarity.percent * n_shingles
    profile_cols = {
        "n_shingles": n_shingles,
        "reach": max_size,
        "shared": F.when(can_match, F.col("shared")),
    }
    profiles = stored(
        census.shared_features(texts)
        .where(n_shingles > 0)
        .withColumns(profile_cols)
        .drop("n_features")
    )
    eligible = profiles.where(F.col("shared").isNotNull())
    candidates = stored(
        texts.select("text_id", "text")
        .join(broadcast_if_small(stored(eligible.drop("shared"))), "text_id")
        .join(
            map_partitions(
                eligible,
                partial(_compute_signatures, similarity=similarity),
                _SIGNATURE_SCHEMA,
            ),
            "text_id",
        )
    )
    members = _with_component(
        texts.drop("text").join(profiles.select("text_id", "n_shingles"), "text_id"),
        _CandidateLinker(candidates, similarity, tile_shingles).components(),
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    components = members.groupBy("component").agg(
        F.min(sort_key).alias("leader"), F.sum("n_rows").alias("component_size")
    )
    duplicate_components = stored(components.where(F.col("component_size") > 1))
    return stored(
        lookup_join(members, duplicate_components, ["component"]).select(
            "digest",
            "n_shingles",
            F.col("leader.first_id").alias("component_id"),
            "component_size",
            (F.col("leader.digest") == F.col("digest")).alias("leads"),
        )
    )


def _with_component(texts: DataFrame, roots: DataFrame) -> DataFrame:
    components = broadcast_if_small(roots.toDF("text_id", "component"))
    return texts.join(components, "text_id", "left").withColumn(
        "component", F.coalesce("component", "text_id")
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[Columns]:
    for batch in batches:
        typicality, signatures = [], []
        for size, shared in zip(batch["n_shingles"].to_pylist(), batch["shared"]):
            counts, fingerprints = (
                column.to_numpy() for column in shared.values.flatten()
            )
            typicality.append(np.log(counts).sum() / size)
            signatures.append(similarity.signatures(size, fingerprints, counts))
        yield {
            "text_id": batch["text_id"],
            "typicality": typicality,
            "signatures": signatures,
        }


class _CandidateLinker:
    """Finds enough edges between candidates to recover the similarity graph's connected components.

    Texts are grouped by a blocking key (``family``), and each family is split into parts of bounded size.
    A tile compares texts either within one part or across two parts, one per ``side``.
    """

    def __init__(
        self, candidates: DataFrame, similarity: Similarity, tile_shingles: int
    ) -> None:
        self._candidates = candidates
        self._similarity = similarity
        self._tile_shingles = tile_shingles

    def components(self) -> DataFrame:
        """Return each connected ``node`` with the ``root`` of its component."""
        singletons = self._candidates.withColumn("component", F.col("text_id"))
        roots = connected_components(
            self._links(self._seats_with_pivots(singletons), singletons)
        )
        grouped = _with_component(self._candidates, roots)
        postings = _cross_component_postings(grouped)
        if postings.isEmpty():
            return roots
        return connected_components(
            roots.union(self._links(self._seats_across_families(postings), grouped))
        )

    def _seats_with_pivots(self, texts: DataFrame) -> DataFrame:
        members, families = self._in_parts(
            _with_pivot(_cross_component_postings(texts)).withColumnRenamed(
                "pivot", "family"
            )
        )
        pivots = families.select(
            F.col("family").alias("text_id"),
            "family",
            _explode_part_indices("parts").alias("part"),
        )
        tile = F.xxhash64("family", "part").alias("tile")
        return members.union(pivots).select("text_id", tile, F.lit(0).alias("side"))

    def _seats_across_families(self, postings: DataFrame) -> DataFrame:
        """Assign texts to second-pass tiles. Each large component gets its own family to skip internal comparisons."""
        texts = stored(_with_pivot(postings))
        weights = texts.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
        oversized = stored(weights.where(F.col("weight") > self._tile_shingles))
        family = F.when(F.col("weight").isNotNull(), -1 - F.col("component")).otherwise(
            F.col("pivot")
        )
        members, families = self._in_parts(
            lookup_join(texts, oversized, ["component"]).withColumn("family", family)
        )

        family_signatures = (
            postings.join(members, "text_id").select("signature", "family").distinct()
        )
        family_pairs = (
            family_signatures.join(
                family_signatures.toDF("signature", "other"), "signature"
            )
            .where(F.col("family") <= F.col("other"))
            .select("family", "other")
            .distinct()
            .join(families, "family")
            .join(families.toDF("other", "other_parts", "other_component"), "other")
            .where(
                F.coalesce(
                    F.col("only_component") != F.col("other_component"), F.lit(True)
                )
            )
        )
        left = named_struct(family="family", part="part")
        right = named_struct(family="other", part="other_part")
        sides = (
            family_pairs.withColumn("part", _explode_part_indices("parts"))
            .withColumn("other_part", _explode_part_indices("other_parts"))
            .where(left <= right)
            .select(
                F.xxhash64(left, right).alias("tile"),
                F.posexplode(F.array_distinct(F.array(left, right))).alias(
                    "side", "seated"
                ),
            )
            .select("tile", "side", "seated.*")
        )
        return members.join(sides, ["family", "part"]).select("text_id", "tile", "side")

    def _in_parts(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each text's ``family`` and ``part``, and each family's ``parts`` and nullable ``only_component``."""
        texts = stored(texts.select("text_id", "family", "component", "n_shingles"))
        weight = F.greatest("n_shingles", F.lit(self._tile_shingles // _TEXTS_PER_PART))
        families = stored(
            texts.groupBy("family").agg(
                F.ceil(F.sum(weight) / self._tile_shingles).alias("parts"),
                F.when(
                    F.min("component") == F.max("component"), F.min("component")
                ).alias("only_component"),
            )
        )
        part = F.pmod(F.xxhash64("text_id"), "parts").alias("part")
        return (
            lookup_join(texts, families, ["family"], "inner").select(
                "text_id", "family", part
            ),
            families,
        )

    def _links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = assignments.join(texts, "text_id")
        return map_groups(
            tiles,
            ["tile"],
            partial(_link_tile, similarity=self._similarity),
            "node long, root long",
        )


def _explode_part_indices(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _cross_component_postings(texts: DataFrame) -> DataFrame:
    """Return postings for signatures that span multiple components.

    ``holders`` is the number of texts with the signature, and ``pivot`` is the most typical of them.
    A length filter drops a text if its size exceeds the ``reach`` (maximum match size) of all the others,
    or their sizes all exceed its own. Pages that share a template but have too much unique content are
    therefore never compared, however many there are.
    """
    postings = (
        texts.drop("text")
        .withColumn("signature", F.explode("signatures"))
        .drop("signatures")
    )
    signature_stats = (
        postings.groupBy("signature")
        .agg(
            (F.min("component") < F.max("component")).alias("spans"),
            F.count("*").alias("holders"),
            F.max(F.struct("typicality", "text_id"))["text_id"].alias("pivot"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest_reach"),
        )
        .where(F.col("spans") & (F.col("smallest") <= F.col("widest_reach")))
    )
    return stored(
        lookup_join(postings, stored(signature_stats), ["signature"], "inner")
        .where(
            (F.col("smallest") <= F.col("reach"))
            & (F.col("n_shingles") <= F.col("widest_reach"))
        )
        .select("signature", "text_id", "component", "n_shingles", "holders", "pivot")
    )


def _with_pivot(postings: DataFrame) -> DataFrame:
    """Return one row per text with the ``pivot`` of its most frequent signature."""
    most_frequent = F.max(F.struct("holders", "pivot"))
    return postings.groupBy("text_id", "component", "n_shingles").agg(
        most_frequent["pivot"].alias("pivot")
    )


def _link_tile(tile: pa.Table, similarity: Similarity) -> Columns:
    """Compare the texts that share a signature and are not yet connected; return the merged components."""
    shingles, sizes = similarity.exact_sets(tile["text"].combine_chunks())
    offsets = arrays.lengths_to_offsets(sizes)
    in_probe = np.zeros(len(shingles), bool)
    signatures = tile["signatures"].combine_chunks()
    sort_order = np.argsort(signatures.flatten().to_numpy())
    index = signatures.flatten().to_numpy()[sort_order]
    postings = arrays.lengths_to_row_indices(signatures.value_lengths().to_numpy())[
        sort_order
    ]
    components, sides, max_sizes = (
        tile[name].to_numpy() for name in ("component", "side", "reach")
    )
    roots, to_compare = components.copy(), sides == 0
    probes = np.flatnonzero(sides == sides.max())
    for probe in probes[np.argsort(-tile["typicality"].to_numpy()[probes])]:
        to_compare[probe] = False
        eligible = (
            to_compare
            & (sizes <= max_sizes[probe])
            & (sizes[probe] <= max_sizes)
            & (roots != roots[probe])
        )
        if not eligible.any():
            continue
        starts, ends = (
            np.searchsorted(index, signatures[probe].values, side)
            for side in ("left", "right")
        )
        overlaps = (
            np.bincount(
                postings[arrays.expand_ranges(starts, ends - starts)],
                minlength=len(sizes),
            )
            > 0
        )
        candidates = np.flatnonzero(eligible & overlaps)
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[
            shingles[arrays.expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        n_common = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * n_common
            >= similarity.percent * (sizes[probe] + sizes[candidates] - n_common)
        ]
        roots[np.isin(roots, roots[matches])] = roots[probe]
    return {"node": components[components != roots], "root": roots[components != roots]}
