"""Mix sources to target weights by balanced sampling (the cube method).

Every document of a source is wanted equally often, say 1.3 times: once for
sure and a second time with probability 0.3. The cube method decides these
fractions so that both the number of words and the number of documents taken
stay at their expected totals: it moves the probabilities of three documents
at a time along the direction that changes neither total until one becomes 0
or 1. Only two documents can remain undecided; those are landed at the end.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import written

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4096
NEAR = 1e-9


def target_words(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order (NULL last) take the weights in turn and share
    ``share`` times all words. None gets over ``most`` times its own words;
    the excess goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[n] for n in free)
        full = [n for n in names if n in free and unit * weight[n] > most * sizes[n]]
        for n in full or free:
            target[n] = most * sizes[n] if full else unit * weight[n]
        if not full:
            break
        left -= sum(target[n] for n in full)
        free -= set(full)
    return target


def flight(chances: list[float], sizes: list[int], rng: random.Random, land: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their size-weighted sum.

    Large documents are decided first, so at most two small ones stay
    undecided. With ``land`` these are drawn, and what the draw adds to the
    words or takes from them is made good by turning round a few decisions.
    """
    out = list(chances)
    active: list[int] = []

    def move(direction: list[float]) -> None:
        forward = min(((1 - out[i]) / d if d > 0 else out[i] / -d) for i, d in zip(active, direction) if d)
        back = min((out[i] / d if d > 0 else (1 - out[i]) / -d) for i, d in zip(active, direction) if d)
        step = forward if rng.random() * (forward + back) < back else -back
        for i, d in zip(active, direction):
            out[i] += step * d
            if out[i] < NEAR or out[i] > 1 - NEAR:
                out[i] = float(round(out[i]))
        active[:] = [i for i in active if 0 < out[i] < 1]

    for i in sorted(range(len(out)), key=lambda i: -sizes[i]):
        if 0 < out[i] < 1:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            move([1, -1, 0] if a == b == c else [b - c, c - a, a - b])
    if land:
        for i in active:
            out[i] = float(rng.random() < out[i])
        excess = sum((now - before) * size for now, before, size in zip(out, chances, sizes))
        for i in sorted(range(len(out)), key=lambda i: -sizes[i]):
            change = sizes[i] * (1 - 2 * out[i])
            if 0 < chances[i] < 1 and abs(excess + change) < abs(excess):
                out[i], excess = 1 - out[i], excess + change
    return out


def _decider(seed: int, turn: int):
    def decide(table):
        # The order and the draws depend on the rows alone, not on how they arrived.
        table = table.sort_by([("row_key", "ascending"), ("doc_id", "ascending")])
        source, group, n_groups = (table.column(c)[0].as_py() for c in ("source", "group", "n_groups"))
        rng = random.Random(f"{seed} {turn} {group} {source}")
        chances = flight(table.column("chance").to_pylist(), table.column("size").to_pylist(), rng, n_groups == 1)
        kept = table.drop_columns(["group", "n_groups"])
        return kept.set_column(kept.column_names.index("chance"), "chance", pa.array(chances))

    return decide


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """Decide how often each document enters a mix with the given source weights.

    Returns ``doc_id``, ``source``, ``row_key``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from the source) and ``copies`` (0 to ``most``,
    rounded up). A source's words taken differ from its target by about one
    small document. NULL and empty texts have size 0. The draw depends on
    the rows and ``seed`` alone. An empty table gives no rows.

    Sources are counted on the driver, one number each. Documents are decided
    in groups of about ``GROUP_ROWS``; what they leave open (two each) goes
    through the same step again until one group per source is left.
    """
    spark = docs.sparkSession
    sized = written(
        docs.select(
            "doc_id", "source",
            F.xxhash64("doc_id", "source", "text").alias("row_key"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "sized-documents",
    )
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = target_words(totals, weights, share, most)
    table = spark.createDataFrame(
        [(n, s, float(wanted[n]), wanted[n] / s if s else 0.0) for n, s in totals.items()],
        "name string, source_size long, target double, ratio double",
    )
    rows = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    whole = F.floor(F.col("ratio") + NEAR)
    rows = rows.withColumn("whole", whole).withColumn("chance", F.greatest(F.lit(0.0), F.col("ratio") - whole)).drop("ratio")
    schema = rows.schema
    decided = []
    for turn in range(100):
        undecided = (F.col("chance") > NEAR) & (F.col("chance") < 1 - NEAR)
        decided.append(rows.where(~undecided))
        rows = rows.where(undecided)
        counts = rows.groupBy("source").count().collect()
        if not counts:
            break
        groups = spark.createDataFrame([(r.source, -(-r["count"] // GROUP_ROWS)) for r in counts], "name string, n_groups long")

        grouped = rows.join(F.broadcast(groups), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        grouped = grouped.withColumn("group", F.pmod(F.xxhash64("row_key", F.lit(turn)), "n_groups"))
        rows = written(grouped.groupBy("source", "group").applyInArrow(_decider(seed, turn), schema), "mixed-documents")
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return out.select("doc_id", "source", "row_key", "size", "source_size", "target", copies.alias("copies"))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each repeated ``copies`` times, with its own columns only.

    Exact repeats of a row share their group's mean number of copies, rounded.
    """
    key = F.xxhash64("doc_id", "source", "text")
    copies = mix.groupBy(F.col("row_key").alias("mix_key")).agg(F.round(F.avg("copies")).cast("int").alias("mix_copies")).where("mix_copies > 0")
    taken = docs.withColumn("mix_key", key).join(copies, "mix_key")
    repeated = taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return repeated.select(*docs.columns)
