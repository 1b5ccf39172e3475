"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.components import connected_components
from storeledger.llm.fingerprints import BYTE_VALUES, power
from storeledger.llm.texts import NO_ID, SPACES, read_documents, text_slices, work_table

# 50 bands of 5 minima find a pair of similarity 0.8 but for one in 400 million.
BANDS, ROWS = 50, 5
HASHES = BANDS * ROWS
BITS = [f"bits{i}" for i in range(4)]  # one low bit of each minimum, packed

MASKS = np.random.default_rng(99).integers(0, 2**32, (2, HASHES, 1), dtype=np.uint32) | np.uint32(1)
BLANK = np.isin(np.arange(256), list(SPACES))
LOWER = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
INVERSE = pow(int(power(1)), -1, 2**64)
FILTER_BITS = 1 << 23
DEALS = 64
BATCH_ROWS = 500  # texts or pairs of sets that a task holds at once


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit fingerprints.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    for first, last, data, starts in text_slices(column):
        inside = ~BLANK[data]
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        before[starts[:-1][starts[:-1] < len(data)]] = False
        behind = np.concatenate([inside[1:], [False]]) if len(data) else inside
        ends_of_text = starts[1:][starts[1:] > 0] - 1
        behind[ends_of_text] = False
        begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~behind) + 1
        # Sums of byte values times powers give every word's fingerprint as a difference.
        steps = np.full(len(data) + 1, power(1))
        steps[0] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(LOWER[data] * np.cumprod(steps)[:-1])])
        back = np.full(len(data) + 1, np.uint64(INVERSE))
        back[0] = 1
        word = mixed((sums[end] - sums[begin]) * np.cumprod(back)[begin] + (end - begin).astype(np.uint64))
        bounds = np.searchsorted(begin, starts)
        shingle = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for i in range(words):
            shingle = shingle * power(7) + word[i : i + len(shingle)]
        shingle = mixed(shingle)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(shingle[a : b - words + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for i in range(a, b):
                    whole = whole * power(11) + word[i]
                yield mixed(whole)
            else:
                yield np.zeros(0, np.uint64)


def set_name(shingles: np.ndarray) -> tuple[int, int]:
    """Two fingerprints that together name a set."""
    return int(shingles.sum().view(np.int64)), int(mixed(shingles ^ np.uint64(0x5BD1E995)).sum().view(np.int64))


def sign(words: int):
    """Size, name, packed low bits and band names of each document's set."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array([int(power(i + 1)) for i in range(ROWS)], np.uint64)
        band_names = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            sizes, names, packed, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                names.append(set_name(shingles))
                if not len(shingles):
                    packed.append(np.zeros(4, np.int64))
                    bands.append(None)
                    continue
                minima = np.full(HASHES, 2**32 - 1, np.uint32)
                for part in range(0, len(shingles), 4096):
                    values = (shingles[part : part + 4096] >> np.uint64(32)).astype(np.uint32)
                    minima = np.minimum(minima, (values * MASKS[0] ^ MASKS[1]).min(1))
                low = (mixed(minima.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
                packed.append(np.packbits(np.append(low, np.zeros(256 - HASHES, np.uint8))).view(np.int64))
                bands.append(mixed((minima.reshape(BANDS, ROWS) * weights).sum(1) + band_names).view(np.int64))
            columns = np.array(packed).reshape(-1, 4)
            yield pa.record_batch(
                [
                    batch.column("key"),
                    pa.array(sizes, pa.int64()),
                    *[pa.array([n[i] for n in names], pa.int64()) for i in range(2)],
                    *[pa.array(columns[:, i]) for i in range(4)],
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["key", "n_shingles", "set1", "set2", *BITS, "bands"],
            )

    return signatures


def estimate(a: str, b: str) -> Column:
    """Similarity from packed bits: two unequal minima still share their low bit half of the time."""
    differ = sum((F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in BITS), F.lit(0))
    return 1 - 2 * differ / HASHES


def compare(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Compare the full sets of the pairs (u, v).

    Adds both sizes, ``n_u`` and ``n_v``, and the shingles that only one of the
    two has, ``differ``.  Sets are made again for the documents in question
    only.  A bit table of fixed size, filled on the cluster, tells the tasks
    which texts to look at; the join afterwards is exact.
    """
    nodes = pairs.select(F.col("u").alias("key")).union(pairs.select("v")).distinct()
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    filled = nodes.select((slot / 32).cast("int").alias("place"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(key), {FILTER_BITS}) % 32 as int))").alias("bit"))
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    rows = filled.groupBy("place").agg(F.bit_or("bit").alias("bits")).toPandas()
    table[rows["place"]] = rows["bits"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((table[slots // 32] >> (slots % 32).astype(np.uint32)) & 1 == 1))
            found = list(shingle_sets(batch.column("text"), words))
            names = [set_name(s) for s in found]
            yield pa.record_batch(
                [batch.column("key"), *[pa.array([n[i] for n in names], pa.int64()) for i in range(2)], pa.array([s.tobytes() for s in found], pa.binary())],
                ["key", "set1", "set2", "shingles"],
            )

    made = texts.select("key", "text", slot.alias("slot")).mapInArrow(sets, "key long, set1 long, set2 long, shingles binary")
    made = work_table(made.join(nodes, "key", "left_semi").dropDuplicates(["key", "set1", "set2"]).select("key", "shingles"), "shingle-sets", BATCH_ROWS)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(name)] for name in "ab")
            differ = [np.setxor1d(x, y, assume_unique=True).view(np.int64) for x, y in zip(a, b, strict=True)]
            sizes = [pa.array([len(x) for x in side], pa.int64()) for side in (a, b)]
            yield pa.record_batch(
                [batch.column("u"), batch.column("v"), *sizes, pa.array(differ, pa.list_(pa.int64()))], ["u", "v", "n_u", "n_v", "differ"]
            )

    both = pairs.join(made.select(F.col("key").alias("u"), F.col("shingles").alias("a")), "u").join(
        made.select(F.col("key").alias("v"), F.col("shingles").alias("b")), "v"
    )
    compared = both.select("u", "v", "a", "b").mapInArrow(differences, "u long, v long, n_u long, n_v long, differ array<long>")
    return work_table(compared, "compared", BATCH_ROWS)


def similar(compared: DataFrame, percent: int) -> DataFrame:
    """The compared pairs whose intersection is at least ``percent`` hundredths of their union."""
    return compared.where((100 - percent) * (F.col("n_u") + F.col("n_v")) >= (100 + percent) * F.size("differ")).select("u", "v")


def candidates_around_centres(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of documents compared with the same centre that may be similar.

    Two sets differ in what only one of them differs in from the centre.  So if
    ``u`` is not similar to the centre, it can only be similar to documents that
    share many of its own differences, about half of theirs.  Differences
    that nobody shares drop out, the others are sorted by rarity, and a pair
    must meet at a difference behind which both have enough left.  Documents
    similar to the centre are in one group already and are not paired.

    In whole numbers, with D for the differences from the centre: u and v are
    similar if 2 * (100 + percent) * |D(u) and D(v)| >= excess(u) + excess(v).
    """
    excess = (100 + percent) * F.size("differ") - (100 - percent) * F.col("n_u")
    around = compared.select(
        F.col("v").alias("centre"), F.col("u").alias("key"), excess.alias("excess"), ((100 - percent) * F.col("n_v")).alias("limit"), "differ"
    )
    outside = F.col("excess") > F.col("limit")
    crowded = around.groupBy("centre").agg(F.count("*").alias("n"), F.bool_or(outside).alias("any")).where("n > 1 and any")
    # A centre may have most documents around it, so each is dealt over several tasks.
    crowded = crowded.select("centre", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("deal"))
    around = around.withColumn("deal", F.pmod(F.hash("key"), F.lit(DEALS)))
    single = around.join(crowded, ["centre", "deal"], "left_semi").select("centre", "key", "excess", "limit", F.explode("differ").alias("shingle"))
    common = single.groupBy("centre", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    rarest_last = Window.partitionBy("centre", "key").orderBy(F.desc("n"), "shingle")
    # How many shared differences follow, this one included, from the rarest on.
    left = single.join(common, ["centre", "shingle"]).withColumn("room", 2 * (100 + percent) * F.row_number().over(rarest_last))
    left = work_table(left.where(F.col("room") >= F.col("excess") - F.col("limit")), "differences")
    a = left.where(outside).alias("a")
    b = left.where(F.col("room") > F.col("excess") + F.col("limit")).alias("b")
    meet = (
        (F.col("a.centre") == F.col("b.centre"))
        & (F.col("a.shingle") == F.col("b.shingle"))
        & (F.least("a.room", "b.room") >= F.col("a.excess") + F.col("b.excess"))
        & ((F.col("b.excess") <= F.col("b.limit")) | (F.col("a.key") < F.col("b.key")))
    )
    return a.join(b, meet).select(F.col("a.key").alias("u"), F.col("b.key").alias("v")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Two documents are linked when the intersection of their sets is at least
    ``percent`` hundredths of the union.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is the document itself), one row for each row of ``docs``.

    Words are lower-cased (A to Z).  Texts without words, null ones too, have an
    empty set and no links.  Equal sets collapse into one node before anything
    is compared, so copies cost nothing, and repeated rows share a group.  A
    null id counts as the smallest.

    Bands of minima propose candidates and the packed low bits estimate their
    similarity; what comes near the threshold is confirmed on full sets.  First
    each document is compared with one centre, which settles groups of copies
    with one link each.  Documents around the same centre are then paired by what they
    share besides it, and all other candidates that still lie in different
    groups are compared as well, so no link between groups is lost.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
    signed = work_table(
        texts.mapInArrow(
            sign(words), "key long, n_shingles long, set1 long, set2 long, " + ", ".join(f"{b} long" for b in BITS) + ", bands array<long>"
        ),
        "signatures",
        BATCH_ROWS,
    )
    sets = work_table(signed.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("key").alias("node")), "shingle-set-names")
    nodes = signed.join(sets, [signed["set1"] == sets["set1"], signed["set2"] == sets["set2"], signed["key"] == sets["node"]], "left_semi")
    bits = nodes.select("key", F.struct(*BITS).alias("bits"))
    in_bands = nodes.select(F.explode("bands").alias("band"), "key")
    crowded = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = work_table(in_bands.join(crowded, "band"), "band-members")

    # The document with most company leads a band; a document's centre is the leader it shares most bands with.
    company = members.groupBy("key").agg(F.sum("n").alias("company"))
    leaders = members.join(company, "key").groupBy("band").agg(F.max_by("key", F.struct("company", -F.col("key"))).alias("leader"))
    shared = members.join(leaders, "band").where("key != leader").groupBy("key", "leader").agg(F.count("*").alias("bands"))
    best = shared.groupBy("key").agg(F.max_by("leader", F.struct("bands", -F.col("leader"))).alias("leader"))
    around = with_bits(best.select(F.col("key").alias("u"), F.col("leader").alias("v")), bits).where(estimate("a", "b") >= percent / 200)
    compared = compare(work_table(around.select("u", "v"), "pairs"), texts, words)
    links = similar(compared, percent)
    groups = connected_components(links)

    # Candidates that are still apart: around one centre, and around different ones.
    least = percent / 100 - 0.2  # five standard errors of the estimate
    inside = with_bits(candidates_around_centres(compared, percent), bits).where(estimate("a", "b") >= least).select("u", "v")
    placed = (
        members.join(groups.select(F.col("u").alias("key"), F.col("v").alias("found")), "key", "left")
        .join(compared.select(F.col("u").alias("key"), F.col("v").alias("centre")), "key", "left")
        .select("band", "key", F.coalesce("found", "key").alias("group"), F.coalesce("centre", "key").alias("centre"))
    )
    split = placed.groupBy("band").agg(*[(F.min(c) < F.max(c)).alias(c) for c in ("group", "centre")]).where("group and centre").select("band")
    apart = work_table(placed.join(split, "band").join(bits, "key"), "band-members-apart")
    a, b = apart.alias("a"), apart.alias("b")
    near = (
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.group") < F.col("b.group"))
        & (F.col("a.centre") != F.col("b.centre"))
        & (F.col("a.centre") != F.col("b.key"))
        & (F.col("b.centre") != F.col("a.key"))
        & (estimate("a.bits", "b.bits") >= least)
    )
    across = a.join(b, near).select(F.col("a.key").alias("u"), F.col("b.key").alias("v"))
    more = compare(work_table(inside.union(across).distinct(), "pairs"), texts, words)
    groups = connected_components(links.union(similar(more, percent)))

    named = sets.join(groups.select(F.col("u").alias("node"), F.col("v").alias("found")), "node", "left").select(
        "set1", "set2", F.coalesce("found", "node").alias("component")
    )
    component = F.coalesce("component", "key")
    return signed.join(work_table(named, "components"), ["set1", "set2"], "left").select(
        F.nullif("key", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(NO_ID)).alias("component_id"),
        (component == F.col("key")).alias("kept"),
    )


def with_bits(pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """Attach the packed bits of both documents of a pair as ``a`` and ``b``."""
    return pairs.join(bits.select(F.col("key").alias("u"), F.col("bits").alias("a")), "u").join(
        bits.select(F.col("key").alias("v"), F.col("bits").alias("b")), "v"
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    return near_duplicates(read_documents(spark, tables_dir), words=2)
