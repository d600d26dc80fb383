"""Mix documents to target weights over a tree such as domain, language, source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.shared import materialize

#: About so many documents of a leaf are put in order at once to find where its budget ends.
SLICE_DOCS = 1_000


@dataclass(frozen=True)
class Mix:
    """Target weights and limits.

    ``weights`` holds, per level, the weight of a value among its siblings; a
    value without one has weight 1, and weight 0 leaves it out. ``budget`` is
    in tokens; None takes as many as the corpus has. No document is used more
    than ``epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget: int | None = None
    epochs: int = 4
    seed: int = 1


def word_count(text: Column) -> Column:
    """Words and single marks in a text, a measure of tokens; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


def _weight(value: Column, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(known[value], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], mix: Mix) -> DataFrame:
    """Adds ``budget`` to ``leaves`` (path, tokens): the tokens each may deliver.

    A node's budget is shared among its children by weight. A child that can't
    deliver its share, even with every epoch, gives all it has, and its
    siblings share the rest. A node's supply is that of its leaves, so only
    what no sibling can deliver is left to the node's own siblings.
    """
    usable = reduce(lambda a, b: a & b, [_weight(F.col("path")[i], mix.weights.get(n, {})) > 0 for i, n in enumerate(levels)])
    leaves = leaves.withColumn("supply", F.when(usable, F.col("tokens") * F.lit(float(mix.epochs))).otherwise(F.lit(0.0)))
    wanted = F.sum("tokens").cast("double") if mix.budget is None else F.lit(float(mix.budget))
    nodes = leaves.agg(F.least(wanted, F.sum("supply")).alias("budget")).withColumn("node", F.array().cast("array<string>"))
    for depth, name in enumerate(levels, 1):
        weight = _weight(F.col("node")[depth - 1], mix.weights.get(name, {}))
        children = leaves.groupBy(F.slice("path", 1, depth).alias("node")).agg(F.sum("supply").alias("supply"))
        children = children.withColumn("weight", F.when(weight > 0, weight).otherwise(F.lit(1.0)))
        parents = nodes.select(F.col("node").alias("parent"), "budget")
        children = children.withColumn("parent", F.slice("node", 1, depth - 1)).join(parents, "parent")
        # By rising supply per weight: those before a child give all they have,
        # the rest share what is left. The share is right where it is largest.
        order = Window.partitionBy("parent").orderBy(F.col("supply") / F.col("weight"), "node")
        spent = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("level", (F.col("budget") - spent) / sharing)
        share = F.max("level").over(Window.partitionBy("parent")) * F.col("weight")
        nodes = children.select("node", F.greatest(F.least("supply", share), F.lit(0.0)).alias("budget"))
    return leaves.drop("supply").join(nodes.withColumnRenamed("node", "path"), "path")


def _cuts(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """(path, passes, cut): whole passes over each leaf, and where its last one ends.

    Documents follow one another by a hash that changes with seed and pass.
    Sums over slices of that order show in which slice the budget ends; only
    that slice is put in order, so no leaf is ever gathered in one task.
    """
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int")
    leaves = budgets.select("path", "budget", "tokens", "docs", passes.alias("passes"))
    leaves = leaves.withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens"))
    leaves = leaves.withColumn("slices", F.ceil(F.col("docs") / SLICE_DOCS))
    place = _place(F.col("key"), F.col("passes"), seed)
    placed = sizes.withColumnRenamed("tokens", "size").join(leaves, "path").withColumn("place", place)
    placed = placed.withColumn("slice", F.floor(F.col("place") / F.lit(2.0**62) * F.col("slices")))

    sums = placed.groupBy("path", "slice", "rest").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("path").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("spent", F.coalesce(F.sum("size").over(before), F.lit(0)))
    ends = sums.where((F.col("spent") <= F.col("rest")) & (F.col("spent") + F.col("size") > F.col("rest"))).select("path", "slice", "spent")
    # Equal rows have equal places: the running sum takes them together.
    running = F.col("spent") + F.sum("size").over(Window.partitionBy("path", "slice").orderBy("place"))
    last = placed.join(ends, ["path", "slice"]).withColumn("running", running)
    last = last.groupBy("path").agg(
        F.max(F.when(F.col("running") <= F.col("rest"), F.col("place"))).alias("cut"), F.min("place").alias("first")
    )
    cut = F.coalesce("cut", F.col("first") - 1, F.lit(2**62))
    return leaves.join(last, "path", "left").select("path", "passes", cut.alias("cut"))


def _place(key: Column, number: Column, seed: int) -> Column:
    """Place of a document in one pass, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key, number, F.lit(seed)), 2)


def mix_documents(docs: DataFrame, levels: Mapping[str, Column], mix: Mix = Mix(), size: Column | None = None) -> DataFrame:
    """Rows of ``docs``, repeated or left out so that tokens follow the target weights.

    ``levels`` names the levels of the tree from the top and gives each one's
    value for a document; a missing value is a group of its own. ``size`` is a
    document's tokens, by default ``word_count`` of text. Adds ``epoch``, the
    pass (from 1) that a row belongs to; all columns stay, and one of that name
    is replaced.

    A leaf's documents are used in whole passes while its budget lasts, then as
    the longest beginning of one more pass that fits. Repeated rows stay
    together. Documents without tokens cost nothing and come in at least once,
    unless weight 0 or the last pass leaves them out. No documents, no rows.
    """
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
    key = F.xxhash64("doc_id", "text")
    tokens = word_count(F.col("text")) if size is None else F.coalesce(size.cast("long"), F.lit(0))
    sizes = materialize(docs.select(path.alias("path"), key.alias("key"), tokens.alias("tokens")), "document-sizes")
    leaves = sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    budgets = materialize(leaf_budgets(leaves, list(levels), mix), "leaf-budgets")
    cuts = materialize(_cuts(sizes, budgets, mix.seed), "leaf-cuts")
    # Names of their own, whatever columns the documents have.
    cuts = cuts.toDF("_mix_path", "_mix_passes", "_mix_cut")

    used = F.col("_mix_passes") + (_place(key, F.col("_mix_passes"), mix.seed) <= F.col("_mix_cut")).cast("int")
    found = docs.withColumn("_mix_path", path).join(cuts, "_mix_path").withColumn("_mix_used", used).where("_mix_used > 0")
    found = found.withColumn("_mix_epochs", F.sequence(F.lit(1), F.col("_mix_used")))
    names = [c for c in docs.columns if c.lower() != "epoch"]
    return found.select(*names, F.explode("_mix_epochs").alias("epoch"))
