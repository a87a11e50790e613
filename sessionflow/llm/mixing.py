"""Mix sources to target weights by Pareto order sampling.

A source's target is its share of all words, held to ``max_copies`` times what
the source has. From the target follows how often each document is expected in
the mix. The whole part of that number is taken for certain; the fraction is an
inclusion probability, and documents are ranked by the odds of a random number
divided by the odds of inclusion. The smallest ranks are taken until the
source's sample has its fixed size in words.

Expected copies rise mildly with a document's length, as longer documents teach
longer context, so inclusion probabilities differ within a source as well.

Defined results: null text is a document of no words, which is never sampled;
null is a source of its own, after all others; equal rows are taken or left
together; an empty table gives an empty mix. Extra columns are kept by
``mixed_documents`` and ignored by ``mix``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents, fresh, stored, word_count
from sessionflow.llm.numbering import weighted_cuts

# Sources in code-point order weigh these, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3.0
# Expected copies grow with (1 + log2 of the words) to this power.
LENGTH_BIAS = 0.25
SEED = 20_231
# A rank is a number of three 16-bit digits.
RANK_DIGITS = 3


def targets(sizes: np.ndarray, weights: np.ndarray, max_copies: float = MAX_COPIES) -> np.ndarray:
    """Words wanted of each source: shares of all words by weight, none above
    ``max_copies`` times its size; what is cut off goes to the others by weight."""
    want = np.zeros(len(sizes))
    free = np.asarray(sizes) > 0
    while free.any():
        left = sizes.sum() - want[~free].sum()
        share = np.where(free, left * weights / weights[free].sum(), 0)
        over = free & (share > max_copies * sizes)
        if not over.any():
            return np.where(free, share, want)
        want = np.where(over, max_copies * sizes, want)
        free &= ~over
    return want


def expected_copies(words: np.ndarray, pull: np.ndarray, target: float, most: float) -> np.ndarray:
    """Copies of each length tier: in proportion to ``pull``, at most ``most``,
    so that the tiers' words come to ``target`` together."""
    copies = np.zeros(len(words))
    free = words > 0
    while free.any():
        scale = (target - (copies * words)[~free].sum()) / (pull * words)[free].sum()
        over = free & (scale * pull > most)
        if not over.any():
            return np.where(free, scale * pull, copies)
        copies = np.where(over, most, copies)
        free &= ~over
    return copies


def _tier(size):
    """Length tier: whole part of log2 of the words, at most 62."""
    return F.when(size > 0, F.floor(F.log2(size))).otherwise(0).cast("int")


def _plan(spark: SparkSession, sized: DataFrame, weights, max_copies: float) -> DataFrame:
    """A row for each source and length tier: source_size, target, copies.

    The driver sees sums only: at most 63 rows a source.
    """
    rows = sized.groupBy("source", "tier").agg(F.sum("size").alias("words")).collect()
    names = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    sizes = np.zeros(len(names))
    for r in rows:
        sizes[number[r.source]] += r.words
    want = targets(sizes, np.array([weights[i % len(weights)] for i in range(len(names))]), max_copies)
    by_source: dict = {s: [] for s in names}
    for r in rows:
        by_source[r.source].append((r.tier, r.words))
    out = []
    for s, own in by_source.items():
        tiers, words = (np.array(x, float) for x in zip(*own))
        copies = expected_copies(words, (1 + tiers) ** LENGTH_BIAS, want[number[s]], max_copies)
        out += [(s, number[s], int(t), int(sizes[number[s]]), float(want[number[s]]), float(c)) for t, c in zip(tiers, copies)]
    return spark.createDataFrame(
        out, "source string, source_no int, tier int, source_size long, target double, expected double"
    )


def _ranked(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with its plan, certain copies, and rank in the draw."""
    plan = plan.withColumnsRenamed({"source": "_source", "tier": "_tier"})
    joined = sized.join(plan, sized.source.eqNullSafe(plan._source) & (sized.tier == plan._tier)).drop("_source", "_tier")
    certain = F.floor(F.col("expected") + 1e-9)
    chance = F.greatest(F.col("expected") - certain, F.lit(0.0))
    u = (F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    odds = (u / (1 - u)) / (chance / (1 - chance))
    place = F.floor(odds / (1 + odds) * float((1 << 16 * RANK_DIGITS) - 1))
    return joined.withColumns({"certain": certain, "position": F.when((chance > 1e-9) & (F.col("size") > 0), place)})


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the rank below which documents are drawn."""
    goals = ranked.groupBy("source_no").agg(
        F.greatest(F.max("target") - F.sum(F.col("certain") * F.col("size")), F.lit(0.0)).alias("goal")
    )
    goals = ranked.sparkSession.createDataFrame(goals.collect(), goals.schema)
    drawn = ranked.where("position is not null").select("source_no", "position", F.col("size").alias("weight"))
    cuts = weighted_cuts(drawn, goals, "source_no", RANK_DIGITS).join(goals, "source_no")
    nearer = F.abs(F.col("before") + F.col("at") - F.col("goal")) <= F.abs(F.col("goal") - F.col("before"))
    return cuts.select("source_no", (F.col("cut") + F.when(nearer, 1).otherwise(0)).alias("end"))


def _sized(docs: DataFrame) -> DataFrame:
    sized = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return sized.withColumn("tier", _tier(F.col("size")))


def _copies():
    return (F.col("certain") + F.coalesce((F.col("position") < F.col("end")).cast("int"), F.lit(0))).cast("int")


def mix(docs: DataFrame, weights=WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Per document: doc_id, size, source_size, target, copies, taken."""
    sized = stored(_sized(docs), "mix_sizes")
    ranked = _ranked(sized, _plan(docs.sparkSession, sized, weights, max_copies))
    return (
        ranked.join(_cuts(ranked), "source_no", "left")
        .withColumn("copies", _copies())
        .select(
            F.col("id").alias("doc_id"), "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights=WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Texts are never shuffled: the plan and the cuts are small tables that join
    the documents where they are read.
    """
    whole = fresh(docs, "_row")
    sized = stored(_sized(docs), "mix_sizes")
    plan = _plan(docs.sparkSession, sized, weights, max_copies)
    cuts = stored(_cuts(_ranked(sized, plan)), "mix_cuts")
    rows = docs.select(
        F.struct(*docs.columns).alias(whole), F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")
    ).withColumn("tier", _tier(F.col("size")))
    return (
        _ranked(rows, plan)
        .join(cuts, "source_no", "left")
        .withColumn("copies", _copies())
        .where("copies > 0")
        .select(whole, F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(f"{whole}.*")
    )


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix(documents(spark, base_dir))
