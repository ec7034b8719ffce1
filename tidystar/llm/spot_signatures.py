"""SpotSigs fingerprints (Theobald et al., 2008), with built-in functions only.

A spot signature is a common word, the *anchor*, with a short chain of the content words after it. Common words
abound in prose and are rare in menus and advertisements, so the set of a page's signatures describes its running
text. Sets are compared by Jaccard similarity. Sets of very different lengths can't be similar, so a search
partitions them by length, and prunes by their rarest signatures within the partitions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.plans.sizing import get_shuffle_partitions, repartition_small_scan
from tidystar.plans.workspace import materialize, scratch_scope

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for from has have in is it of on that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_WORD = r"[\p{L}\p{N}\p{M}]+"
_RANGES_PER_PARTITION = 16
_MOST_RANGES = 1_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often a lambda in the body reads it."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class SpotSignatureConfig:
    """An anchor's chain has ``chain`` content words, each ``distance`` content words after the one before.

    In a run of ``stretch`` or more words without an anchor, a chain starts at every word.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    distance: int = 1
    chain: int = 2
    stretch: int = 12

    def __post_init__(self):
        if self.distance < 1 or self.chain < 1 or self.stretch < 1:
            raise ValueError("distance, chain and stretch must be positive")

    def signatures(self, text: Column) -> Column:
        """A text's sorted, distinct signatures as 64-bit hashes, ignoring case and punctuation.

        The start of the text is an anchor too, and a chain may be cut short by the end. So that lists and text in other
        languages count too, a long stretch without common words has a chain at every word, as has a whole text without
        them. A text without any words, like the null or empty text, has its own hash as its only signature.
        """
        text = coalesce(text, lit(""))

        def of_parts(words: Column, content: Column, spots: Column) -> Column:
            def signature(anchor: Column, before: Column) -> Column:
                steps = range(
                    self.distance - 1, self.distance * self.chain, self.distance
                )
                return xxhash64(
                    anchor, *(get(content, before + step) for step in steps)
                )

            def stretch_before(end: Column, number: Column) -> Column:
                start = coalesce(get(spots, number - 1) + 1, lit(0))
                return when(
                    end - start >= self.stretch,
                    sequence(start - number, end - number - 1),
                )

            # The n-th anchor, at place p, has p - n content words before it.
            anchored = transform(
                spots,
                lambda place, number: signature(get(words, place), place - number),
            )
            stretches = F.filter(
                transform(array_append(spots, size(words)), stretch_before), isnotnull
            )
            unanchored = transform(
                array_append(flatten(stretches), 0), lambda at: signature(lit(""), at)
            )
            return (
                when(size(spots) > 0, concat(anchored, unanchored))
                .when(
                    size(words) > 0,
                    transform(words, lambda _, place: signature(lit(""), place)),
                )
                .otherwise(array(xxhash64(text)))
            )

        def of_places(words: Column, places: Column) -> Column:
            content = F.filter(words, lambda _, place: get(places, place) < 0)
            parts = struct(
                content.alias("content"), array_remove(places, -1).alias("spots")
            )
            return _let(
                parts, lambda own: of_parts(words, own["content"], own["spots"])
            )

        def of_words(words: Column) -> Column:
            places = transform(
                words,
                lambda word, place: when(word.isin(*self.anchors), place).otherwise(-1),
            )
            return _let(places, lambda own: of_places(words, own))

        return sort_array(
            array_distinct(
                _let(regexp_extract_all(lower(text), lit(_WORD), 0), of_words)
            )
        )


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text: hexadecimal numbers between spaces."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(signatures: Column, threshold: float) -> Column:
    """A number that differs by one at most between two sets that reach the threshold."""
    return floor(log(size(signatures)) / (1e-6 - math.log(threshold)))


def jaccard_similarity(a: Column, b: Column, threshold: float = 0.0) -> Column:
    """The Jaccard similarity of two sets; but 0, without comparing, if their lengths rule out the threshold."""
    shorter = least(size(a), size(b))
    longer = greatest(size(a), size(b))
    jaccard = _let(
        size(array_intersect(a, b)), lambda shared: shared / (shorter + longer - shared)
    )
    return when(shorter / longer >= threshold, jaccard).otherwise(0.0)


def _assign_id_ranges(rows: DataFrame) -> DataFrame:
    """Give the rows a ``range`` of ids, and copy each range's highest id into the next as a guest, in a ring.

    The ranges end at a bounded number of ids picked by hash, so they are even however the ids are spread.
    """
    ids = rows.select("id").filter("id IS NOT NULL")
    wanted = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MOST_RANGES
    )
    picked = (
        ids.distinct()
        .orderBy(xxhash64("id"))
        .limit(wanted)
        .union(ids.select(F.max("id")))
        .dropna()
    )
    ends = sorted({end for (end,) in picked.collect()}) or [0]
    ends_array = from_json(lit(str(ends)), "array<bigint>")
    steps = lit([1 << power for power in reversed(range(len(ends).bit_length()))])

    def advance(below: Column, step: Column) -> Column:
        return when(
            get(ends_array, below + step - 1) < col("id"), below + step
        ).otherwise(below)

    placed = rows.withColumn("home", aggregate(steps, lit(0), advance))
    is_end = get(ends_array, "home").eqNullSafe(col("id"))
    placed = placed.withColumn(
        "is_guest", explode(when(is_end, lit([0, 1])).otherwise(lit([0])))
    )
    return placed.withColumn("range", (col("home") + col("is_guest")) % len(ends)).drop(
        "home"
    )


def pair_with_next_document(
    docs: DataFrame,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id, ``text`` and ``signatures``, with ``next_text`` and ``next_signatures`` by descending id.

    The first row follows the last, so a single row follows itself. Texts are shuffled once and fingerprinted whole.
    A null text counts as empty. Null ids come last, rows with equal ids are ordered by descending text, and if all
    ids are null an empty text follows the last row. Other columns are ignored, and no rows give no rows.
    """
    text = coalesce(col(text_column), lit(""))
    rows = _assign_id_ranges(
        docs.select(col(id_column).cast("bigint").alias("id"), text.alias("text"))
    )
    order = (desc("is_guest"), "id", "text")
    rows = rows.repartition(
        get_shuffle_partitions(docs.sparkSession), "range"
    ).sortWithinPartitions("range", *order)
    upwards = Window.partitionBy("range").orderBy(*order)
    rows = rows.withColumn("signatures", spots.signatures(col("text")))
    empty = {"text": lit(""), "signatures": array(xxhash64(lit("")))}
    following = {
        f"next_{name}": coalesce(lag(name).over(upwards), value)
        for name, value in empty.items()
    }
    rows = rows.withColumns(following).filter("is_guest = 0")
    return rows.select(col("id").alias(id_column), "text", "signatures", *following)


def _max_missing_signatures_sql(threshold: float) -> str:
    """SQL for how many of a set's ``size`` signatures a similar set may lack, with a margin for rounding."""
    return f"size * (1 - {threshold}D) + 0.000001"


def _find_candidate_ids(
    sets: DataFrame, sizes: DataFrame, threshold: float
) -> DataFrame:
    """The ids of the sets that aren't ruled out by having too many signatures that no other set has.

    The counting tells who owns such a signature, so most of a corpus drops out without being joined to the counts.
    """
    uses = sets.select("id", explode("signatures").alias("signature"))
    owners = (
        uses.groupBy("signature")
        .agg(F.min("id").alias("id"), count("*").alias("uses"))
        .filter("uses = 1")
    )
    unshared = owners.groupBy("id").agg(count("*").alias("unshared"))
    return (
        sizes.join(unshared, "id", "left")
        .filter(f"nvl(unshared, 0) <= {_max_missing_signatures_sql(threshold)}")
        .select("id")
    )


def _filter_sets_by_id(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The sets with the given distinct ids. These are staged, so that a few are fetched without shuffling all sets."""
    return join_dimension(
        sets.select("id", "signatures"),
        materialize(ids),
        "id",
        how="semi",
        spread_by=None,
    )


def _index(sets: DataFrame, threshold: float) -> DataFrame:
    """Lists of ids in ascending order, such that two similar sets are together in at least one.

    An entry has its ``place`` in the index and the ``first`` place of its list. A set is listed under its rarest
    signatures, as many as a similar set can't all lack, in its own length partition and in the next.
    """
    partition = length_partition(col("signatures"), threshold).alias("partition")
    uses = sets.select(
        "id",
        size("signatures").alias("size"),
        partition,
        explode("signatures").alias("signature"),
    )
    uses = join_dimension(
        uses, uses.groupBy("signature").count(), "signature", spread_by="id"
    )
    rarity = row_number().over(Window.partitionBy("id").orderBy("count", "signature"))
    rarest = uses.withColumn("rarity", rarity).filter(
        f"count > 1 AND rarity <= {_max_missing_signatures_sql(threshold)} + 1"
    )
    entries = materialize(
        rarest.selectExpr(
            "signature", "explode(array(partition, partition + 1)) AS cell", "id"
        )
    )
    entries = number_rows(entries, entries.columns, "place")
    lists = entries.groupBy("signature", "cell").agg(F.min("place").alias("first"))
    return materialize(
        join_dimension(entries, lists, ["signature", "cell"], spread_by="id").select(
            "id", "place", "first"
        )
    )


def _find_earliest_similar(sets: DataFrame, threshold: float) -> DataFrame:
    """For the ids of distinct sets that have one, the smallest id of a similar set as ``original``.

    An entry reads its list from the head, in ever longer steps, and stops once it has passed its best match. So a
    large group of near copies is compared with its first few members, and not in all pairs. A step moves only the
    sets that it compares.
    """
    index = _index(sets, threshold)
    others = index.selectExpr("place AS probe", "id AS other")
    best = sets.selectExpr("id", "id AS original").limit(0)
    waiting = index.filter("first < place")
    step = 4
    while not waiting.isEmpty():
        probes = waiting.selectExpr(
            "*", f"explode(sequence(first, least(first + {step}, place) - 1)) AS probe"
        )
        probes = materialize(join_dimension(probes, others, "probe", spread_by="id"))
        compared = _filter_sets_by_id(
            sets, probes.selectExpr("explode(array(id, other)) AS id").distinct()
        )
        pairs = probes.select("id", "other").distinct()
        other_sets = compared.toDF("other", "other_signatures")
        pairs = join_dimension(pairs, other_sets, "other", spread_by="id").join(
            compared, "id"
        )
        similar = pairs.filter(
            jaccard_similarity(col("signatures"), col("other_signatures"), threshold)
            >= threshold
        )
        best = (
            best.union(similar.select("id", "other"))
            .groupBy("id")
            .agg(F.min("original").alias("original"))
        )
        best = materialize(best)
        last = probes.filter(f"probe = first + {step - 1} AND probe + 1 < place").join(
            best, "id", "left"
        )
        waiting = materialize(
            last.filter("nvl(other < original, true)").selectExpr(
                "id", "place", "probe + 1 AS first"
            )
        )
        step *= 4
    return best


def find_originals(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each document id, as ``original_id``, the smallest id whose fingerprint has the threshold of likeness to it.

    That is the id itself if there is no smaller one. The search is exact, and a likeness right at the threshold
    counts. A null text counts as empty, and texts of any length are read whole. Rows with a null id take no part;
    rows with the same id are one document, with the signatures that sort first. Other columns are ignored, and no
    rows give no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = docs.select(
        col(id_column).cast("bigint").alias("id"), col(text_column).alias("text")
    )
    rows = repartition_small_scan(rows.filter("id IS NOT NULL"), "id").select(
        "id", spots.signatures(col("text")).alias("own")
    )
    with scratch_scope(docs.sparkSession):
        rows = (
            rows.groupBy("id")
            .agg(F.min("own").alias("signatures"))
            .withColumn("size", size("signatures"))
        )
        rows = materialize(
            rows.withColumn("digest", sha2(fingerprint(col("signatures")), 256))
        )
        firsts = materialize(
            rows.groupBy("digest", "size").agg(F.min("id").alias("id"))
        )
        matchable = _find_candidate_ids(
            rows.join(firsts, "id", "semi"), firsts, threshold
        )
        best = _find_earliest_similar(
            materialize(_filter_sets_by_id(rows, matchable)), threshold
        )
        originals = firsts.join(best, "id", "left").selectExpr(
            "digest", "nvl(original, id) AS original_id"
        )
        result = join_dimension(
            rows.select("id", "digest"), originals, "digest", spread_by="id"
        )
        return materialize(
            result.select(col("id").alias(id_column), "original_id"), outlive_scope=True
        )
