"""Near-duplicate documents by a parity-sketch join on word shingles.

The Jaccard similarity of two shingle sets of sizes m and n reaches t only if at most
(1 - t) / (1 + t) * (m + n) shingles are in one of them alone. Each set is hashed to a
sketch of parities: a shingle flips one bit, so the Hamming distance of two sketches
never exceeds the number of shingles in one set alone. The sketches of a size band are cut into
one block more than that radius, so similar sets agree on a block, and a join on
blocks finds them. Candidates are then cut by the distance of short sketches and
verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import drop, read, slices, stored, text_bytes
from shelfscan.llm.components import components
from shelfscan.llm.words import mix, shingle_hashes, word_hashes

#: Blocks joined per size band. A pair just at the threshold differs in a given block with a chance of 1 - 1/e
#: at most, so it shares fewer than two of 40 about once in four million times.
BLOCKS = 40
SKETCH_WORDS = 8
#: Documents sharing a block that are all compared with each other.
SMALL_BLOCK = 16
#: Members of a crowd's part that are compared in full; splitting it further makes more rows than their pairs.
SMALL_PART = 128
#: Levels into which the members of a crowd are sorted by their differences from its usual shingles.
LEVELS = 10
#: Size of the filter that tells which documents may be candidates. It is sent to every worker; if
#: it fills up, more sets are made than needed.
FILTER_BITS = 1 << 27


def _block_keys(shingles: np.ndarray, band: int, percent: int, blocks: int) -> np.ndarray:
    """Keys of the non-empty blocks of a set's sketch, cut for sets of up to 2**band shingles.

    A block's key is the parity of its bits, folded to 64 bits as the XOR of its shingles'
    hashes. Short sketches have fewer blocks than are joined; further sketches with other
    hash functions supply the rest.
    """
    radius = (100 - percent) * (2 << band) // (100 + percent)
    cuts = radius + 1
    found = np.zeros(blocks, np.uint64)
    for sketch in range(-(-blocks // cuts)):
        seeded = mix(shingles + np.uint64((band << 16) + sketch + 1))
        block = (seeded >> np.uint64(32)) % np.uint64(cuts) + np.uint64(sketch * cuts)
        chosen = block < blocks
        np.bitwise_xor.at(found, block[chosen].astype(np.int64), seeded[chosen])
    used = np.flatnonzero(found)
    return mix(found[used] + used.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch of 64 * SKETCH_WORDS bits."""
    bits = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _prints(width: int, percent: int, blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, high, low, keys, sketches = [], [], [], [], []
            for text in text_bytes(batch.column("text")):
                shingles = np.unique(shingle_hashes(word_hashes(text), width))
                size = len(shingles)
                sizes.append(size)
                high.append(np.bitwise_xor.reduce(shingles) if size else np.uint64(0))
                low.append(mix(shingles + np.uint64(1)).sum(dtype=np.uint64))
                band = max(size - 1, 0).bit_length()
                # A partner may be larger by 100 / percent and so in the next band.
                bands = range(band, max(size * 100 // percent - 1, 0).bit_length() + 1) if size else ()
                keys.append(np.concatenate([np.empty(0, np.uint64), *(_block_keys(shingles, b, percent, blocks) for b in bands)]))
                sketches.append(_sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(high, np.uint64).view(np.int64)),
                 pa.array(np.array(low, np.uint64).view(np.int64)), _lists(keys), _lists(sketches)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])
    return run


def _filter_bits(ids: DataFrame) -> np.ndarray:
    """A filter of FILTER_BITS bits with one set for each of ``ids``, made of 64-bit words."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = ids.select(F.shiftright(bit, 6).alias("word"), F.pmod(bit, F.lit(64)).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found


def _shingle_sets(width: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in slices(batches, "text"):
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((bits[bit >> 6] >> (bit & 63)) & 1 > 0))
            sets = [np.unique(shingle_hashes(word_hashes(text), width)) for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(sets)], names=["node", "shingles"])
    return run


def _distance(a: Column, b: Column) -> Column:
    """Hamming distance of two sketches."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def _near(pairs: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` whose sizes and sketches allow a link."""
    side = lambda name: leaders.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))
    near = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (
        _distance(F.col("s_a"), F.col("s_b")) * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    return pairs.where("a < b").distinct().join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b")


def _all_pairs(members: DataFrame, group: str, *more: str) -> DataFrame:
    """Pairs (a, b) of the nodes in each group, with the columns ``more`` of both."""
    side = lambda name: members.select(group, F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in more])
    return side("a").join(side("b"), group).where("a < b")


def shared_blocks(leaders: DataFrame, made: list[str]) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that share a small block, and crowds (crowd, node) of those that share a larger one.

    Large blocks with the same most widely shared document make one crowd, as copies of one text share many blocks. Documents
    that are in a single large block hold a common passage there: similar ones would share a second block, large or small.
    """
    blocks = leaders.select(F.explode("keys").alias("key"), "node")
    sizes = blocks.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(blocks.join(sizes, "key"), "shared-blocks", made)
    # A document has few blocks, so they fit in a row.
    large = F.collect_list(F.when(F.col("members") > SMALL_BLOCK, F.col("key")))
    crowded = (shared.groupBy("node").agg(F.sum(F.log("members")).alias("reach"), large.alias("large"))
               .where(F.size("large") > 1).select(F.explode("large").alias("key"), "node", "reach"))
    widest = crowded.groupBy("key").agg(F.max(F.struct("reach", "node"))["node"].alias("crowd"))
    return (_all_pairs(shared.where(F.col("members") <= SMALL_BLOCK), "key").select("a", "b"),
            crowded.join(widest, "key").select("crowd", "node").distinct())


def with_company(sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``sets`` (row, node, shingles) that may be similar to another one.

    A set that shares ``percent`` of its union with another holds at most the rest of its shingles alone. This leaves out
    documents that have only a passage in common, however many they are.
    """
    alone = (sets.select("row", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("holders"), F.min("row").alias("row"))
             .where("holders = 1").groupBy("row").agg(F.count("*").alias("alone")))
    few = F.coalesce("alone", F.lit(0)) * 100 <= F.size("shingles") * (100 - percent)
    return sets.join(alone, "row", "left").where(few).select(*sets.columns)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose shingle sets share ``percent`` of their union."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("sizes"),
                    F.size(F.array_intersect("set_a", "set_b")).alias("common")))
    return both.where((F.col("common") * 100) >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")


def pair_groups(pairs: DataFrame, sets: DataFrame, repeated: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """(node, component) of the similar ``pairs`` (a, b) with a < b, and of the further links ``repeated``.

    Each document is compared with the smallest of its candidates first. Most pairs of a group are tied together by that, and only
    those that are not are compared then: so the sets that are moved grow with the documents, not with the pairs of a group.
    """
    first = pairs.groupBy("b").agg(F.min("a").alias("first"))
    groups = components(_similar(first.select(F.col("first").alias("a"), "b"), sets, percent).unionByName(repeated))
    side = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    others = pairs.join(first, "b").where("a <> first").join(side("a"), "a", "left").join(side("b"), "b", "left").where(apart).select("a", "b")
    others = stored(others, "other-pairs", made)
    if others.isEmpty():
        return groups
    return components(_similar(others, sets, percent).unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` (crowd, row, node) with their group and the crowd's total, of crowds that hold several groups."""
    named = members.join(groups, "node", "left").select("crowd", "row", "node", F.coalesce("component", "node").alias("group"))
    several = named.groupBy("crowd").agg(F.count("*").alias("total"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return named.join(several.select("crowd", "total"), "crowd")


def _merged(members: DataFrame) -> DataFrame:
    """``members`` (crowd, row, node), with each crowd moved into the largest one that holds the document it is named after.

    Blocks of the same documents often have different names, and would be searched once for each.
    """
    sizes = members.groupBy("crowd").agg(F.count("*").alias("size"))
    widest = members.join(sizes, "crowd").groupBy(F.col("node").alias("name")).agg(F.max(F.struct("size", "crowd"))["crowd"].alias("into"))
    return (members.join(widest, members["crowd"] == widest["name"], "left")
            .select(F.coalesce("into", "crowd").alias("crowd"), "row", "node").distinct())


def rare_differences(members: DataFrame, percent: int) -> DataFrame:
    """The rare differences from the usual shingles that similar ``members`` of a crowd have in common.

    ``members`` has crowd, row, node, group, n, diff and weight. The more two sets differ from the usual shingles, the more of these
    differences they must share to be similar, and the earlier the first shared one comes if the rarest are first. So members are sorted into
    levels by how much they differ, and each pair of levels (lower, upper) gets only as many differences as its members need.
    ``side`` is 1 for the lower level, 2 for the upper one and 0 if both are the same.
    """
    members = members.withColumn("size", F.size("diff")).withColumn("level", F.least(F.floor(F.col("size") * LEVELS / F.col("n")), F.lit(LEVELS)))
    levels = members.groupBy("crowd", "level").agg(F.min("weight").alias("lightest"), F.max("size").alias("most"),
                                                   F.min("group").alias("low"), F.max("group").alias("high"))
    others = levels.select("crowd", F.col("level").alias("other"), "lightest", "most", F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    meeting = (levels.select("crowd", "level", "low", "high").join(others, "crowd")
               .where(F.least("low", "other_low") < F.greatest("high", "other_high")).select("crowd", "level", "other", "lightest", "most"))
    shared = F.greatest(F.lit(1), F.ceil((F.col("weight") + F.col("lightest")) / (2 * (100 + percent)) - 1e-9))
    enough = shared <= F.least("most", "size")
    single = members.select("crowd", "row", "node", "group", "n", "size", "weight", "level", F.explode("diff").alias("shingle"))
    holders = single.groupBy("crowd", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    # Differences that one member holds alone come first.
    alone = F.col("size") - F.count("*").over(Window.partitionBy("crowd", "row"))
    place = F.row_number().over(Window.partitionBy("crowd", "row").orderBy("holders", "shingle")) + alone
    # Similar sets differ by a share of their size at most.
    places = F.least(F.floor(F.col("n") * (100 - percent) / percent + 1e-9), F.col("size") - shared) + 1
    side = F.when(F.col("level") == F.col("other"), 0).when(F.col("level") < F.col("other"), 1).otherwise(2)
    return (single.join(holders, ["crowd", "shingle"]).withColumn("place", place).join(meeting, ["crowd", "level"])
            .where((F.col("place") <= places) & enough)
            .select("crowd", "shingle", F.least("level", "other").alias("lower"), F.greatest("level", "other").alias("upper"),
                    side.alias("side"), "row", "node", "group"))


def crowd_groups(crowds: DataFrame, sets: DataFrame, groups: DataFrame, leaders: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """``groups`` (node, component), joined by the links between similar documents of each crowd.

    A crowd's usual shingles are those that most members hold. Each member differs from them by some
    shingles, held or lacking. The hub is the member that differs least for its size, and all members are compared with it.
    If two similar members differ by no common shingle, both are similar to the hub: their distance is the sum of their
    differences, and the hub's is no larger than either's. All others share a difference, so the crowd is split into
    those that share one. Few members share any one, at most half, so that after some rounds all parts are small and
    are compared in full.

    Only links between different groups matter, so a crowd or part within one group is done. As Jaccard distance is a
    metric, a member of the hub's group can only be similar to one of another group if their distances from the hub are
    close; the others leave the crowd. If at least half of it leaves, the rest is a crowd of its own, with another hub.
    A round's wide tables are dropped when its groups and parts are stored.
    """
    spark = sets.sparkSession
    sets = stored(sets.join(crowds.select("node").distinct(), "node").withColumn("row", F.xxhash64("node", "shingles"))
                  .dropDuplicates(["row"]), "all-crowd-sets", everyone := [])
    sets = stored(with_company(sets, percent), "crowd-sets", made)
    drop(spark, everyone)
    split = stored(_apart(_merged(crowds.join(sets.select("node", "row"), "node")), groups).withColumn("side", F.lit(0)), "crowds", made)
    across = "group_a <> group_b and (side_a = 0 or side_a <> side_b)"
    limit = (100 - percent) / 100 + 1e-9
    while not split.isEmpty():
        wide: list[str] = []
        in_parts = _all_pairs(split.where(F.col("total") <= SMALL_PART), "crowd", "group", "side").where(across).select("a", "b")
        in_parts = stored(_near(in_parts, leaders, percent), "part-pairs", wide)
        held = split.where(F.col("total") > SMALL_PART).select("crowd", "total", "row").join(sets, "row")
        usual = (held.select("crowd", "total", F.explode("shingles").alias("shingle")).groupBy("crowd", "total", "shingle").agg(F.count("*").alias("holders"))
                 .where("2 * holders > total").groupBy("crowd").agg(F.collect_list("shingle").alias("usual")))
        usual_or_none = F.coalesce("usual", F.expr("cast(array() as array<long>)"))
        differences = stored(held.join(usual, "crowd", "left").select(
            "crowd", "row", "node", F.size("shingles").alias("n"),
            F.concat(F.array_except("shingles", usual_or_none), F.array_except(usual_or_none, "shingles")).alias("diff")), "crowd-differences", wide)
        weight = F.size("diff") * (100 + percent) - F.col("n") * (100 - percent)
        differences = differences.withColumn("weight", weight)
        hubs = differences.groupBy("crowd").agg(F.min(F.struct("weight", "row", "node", "n", "diff")).alias("hub"))
        distance = F.size("diff") + F.size("hub.diff") - 2 * F.size(F.array_intersect("diff", "hub.diff"))
        near = (differences.join(hubs, "crowd").withColumn("distance", distance)
                .select("crowd", "row", "node", F.col("hub.node").alias("hub"),
                        (F.col("distance") * (100 + percent) <= (F.col("n") + F.col("hub.n")) * (100 - percent)).alias("linked"),
                        (2 * F.col("distance") / (F.col("n") + F.col("hub.n") + F.col("distance"))).alias("gap")))
        near = stored(near, "crowd-hubs", wide)
        links = near.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b")).unionByName(_similar(in_parts, sets, percent))
        groups = components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        # The hub has no distance from itself, so the smallest gap is in its group.
        members = _apart(near.select("crowd", "row", "node"), groups).join(near.select("crowd", "row", "gap"), ["crowd", "row"])
        members = stored(members, "crowd-members", wide)
        main = members.groupBy("crowd").agg(F.min_by("group", "gap").alias("main"))
        members = members.join(main, "crowd")
        others = members.where("group <> main").groupBy("crowd").agg(F.min("gap").alias("nearest"))
        left = members.join(others, "crowd").where((F.col("group") != F.col("main")) | (F.col("gap") >= F.col("nearest") - limit))
        left = stored(left.select("crowd", "row", "node", "group", "total"), "crowd-rest", wide)
        sizes = left.groupBy("crowd").agg(F.count("*").alias("left"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        left = left.join(sizes.select("crowd", "left"), "crowd")
        smaller = (F.col("left") * 2 <= F.col("total")) | (F.col("left") <= SMALL_PART)
        differing = left.where(~smaller).select("crowd", "row", "group").join(differences, ["crowd", "row"])
        rare = stored(rare_differences(differing, percent), "crowd-parts", wide)
        # Neighbouring shingles often have the same holders, which then make one part.
        part = ["crowd", "shingle", "lower", "upper"]
        parts = (rare.groupBy(*part).agg(F.count("*").alias("total"), F.expr("bit_xor(xxhash64(row))").alias("names"), F.min("group").alias("low"),
                                         F.max("group").alias("high"), F.min("side").alias("first"), F.max("side").alias("last"))
                 .where("low < high and (lower = upper or first < last)"))
        parts = rare.join(parts, part).select(F.xxhash64("total", "names").alias("crowd"), "row", "node", "group", "total", "side").distinct()
        rest = left.where(smaller).select("crowd", "row", "node", "group", F.col("left").alias("total"), F.lit(0).alias("side"))
        split = stored(parts.unionByName(rest), "crowd-split", made)
        drop(spark, wide)
    return groups


def similar_groups(docs: DataFrame, leaders: DataFrame, repeated: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of the similar documents of ``leaders``, which has node, n_shingles, keys and sketch.

    ``repeated`` holds further links (a, b).
    """
    made: list[str] = []
    pairs, crowds = shared_blocks(leaders, blocks := [])
    pairs, crowds = stored(_near(pairs, leaders, percent), "candidate-pairs", made), stored(crowds, "crowded", made)
    drop(docs.sparkSession, blocks)
    # The texts stay where they are read: each task makes the sets of those that the filter holds.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowds.select(F.col("node").alias("id")))
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_bits(ids))
    texts = docs.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit"))
    sets = texts.mapInArrow(_shingle_sets(width, wanted), "node long, shingles array<long>")
    sets = stored(sets, "shingle-sets", made)
    groups = pair_groups(pairs, sets, repeated, percent, made)
    groups = crowd_groups(crowds, sets, groups, leaders, percent, made)
    drop(docs.sparkSession, made)
    return groups


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, blocks: int = BLOCKS) -> DataFrame:
    """Groups of documents that share ``percent`` of their shingles of ``width`` words.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns a row per
    row of ``docs``: doc_id, n_shingles (distinct shingles) and component_id, the smallest
    doc_id reachable over links. Null, empty and blank texts have no shingles and stand
    alone. Rows that repeat a doc_id count as one document. A row without doc_id takes
    no part and has no component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = stored(docs.mapInArrow(_prints(width, percent, blocks),
                                    "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch array<long>"), "prints", printed := [])
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("node"))
    leaders = filled.join(classes, same).where("doc_id = node").select("node", "n_shingles", "keys", "sketch")
    leaders = stored(leaders, "leaders", made := [])
    # A document whose rows differ belongs to several classes, which its id ties together.
    named = filled.join(classes, same).select("doc_id", "node")
    torn = named.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    repeated = named.join(torn, "doc_id").select(F.col("node").alias("a"), "b").where("b < a").distinct()
    # What is still needed of the prints is narrow: the class of each document.
    rows = stored(prints.select("doc_id", *same).join(classes, same, "left").select("doc_id", "n_shingles", "node"), "classes")
    repeated = stored(repeated, "repeated")
    drop(docs.sparkSession, printed)
    groups = similar_groups(docs, leaders, repeated, width, percent)
    drop(docs.sparkSession, made)
    return (rows.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read(spark, root, "documents"))
