"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees are grown on the labelled documents, every path in them becomes a rule (a
conjunction of limits on statistics), and a logistic model with an L1 penalty gives most rules
the weight 0. What remains is one Spark column expression, so scoring needs no model object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridzonal.llm.line_frequency import profile_block
from gridzonal.llm.words import Words, blocks, segment_sums

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Kinds of bytes that are counted besides.
KINDS = {
    "capitals": range(65, 91), "digits": range(48, 58), "marks": b"!?", "stops": b".,;:", "pipes": b"|",
    "brackets": b"{}[]()<>/\\=_", "feeds": b"\n", "beyond_ascii": range(192, 256),
}


def count_block(words: Words) -> pa.StructArray:
    profile = profile_block(words)
    columns = [profile.field(name) for name in COUNTS]
    for kind in KINDS.values():
        columns.append(pa.array(segment_sums(np.isin(np.arange(256), list(kind))[words.data], words.bounds)))
    longest = np.zeros(len(words.counts), dtype=np.int64)
    np.maximum.at(longest, words.row, words.end - words.start)
    return pa.StructArray.from_arrays([*columns, pa.array(longest)], [*COUNTS, *KINDS, "longest"])


def count_column(column: pa.Array) -> pa.Array:
    parts = [count_block(words) for words in blocks(column)]
    return pa.concat_arrays(parts) if parts else count_block(Words.of(np.zeros(0, np.uint8), np.zeros(1, np.int64)))


def statistics(text: str) -> Column:
    """A struct of ratios that describe a whole text; all are 0 for null and empty texts."""
    counts = F.arrow_udf(count_column, ", ".join(f"{name} long" for name in (*COUNTS, *KINDS, "longest")))(text)

    def ratios(c: Column) -> Column:
        words, chars = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["word_chars"], F.lit(1))
        lines = c["feeds"] + 1
        return F.struct(
            F.log1p(c["n_words"]).alias("log_words"), (c["word_chars"] / words).alias("word_length"),
            (c["n_symbols"] / words).alias("symbols"), (c["n_dup_lines"] / lines).alias("repeated_lines"),
            (c["n_repeat_words"] / words).alias("repeated_words"), (c["n_words"] / lines).alias("line_words"),
            *[(c[k] / chars).alias(k) for k in KINDS if k != "feeds"], F.log1p(c["longest"]).alias("log_longest"),
        )

    return F.transform(F.array(counts), ratios)[0]


Rule = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights. A rule is a tuple of (statistic, above, limit)."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: str) -> Column:
        """The probability of label 1 from the struct column ``stats``."""
        terms = [rule_column(rule, stats).cast("double") * weight for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def rule_column(rule: Rule, stats: str) -> Column:
    """Whether all limits of a rule hold."""
    return reduce(Column.__and__, [F.col(f"{stats}.{s}") > at if above else F.col(f"{stats}.{s}") <= at for s, above, at in rule])


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rules on all paths from the root of a tree, read from its ``toDebugString``."""
    rules, path = set(), []
    for indent, index, sign, limit in re.findall(r"\n( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description):
        path = path[: len(indent) - 2] + [(names[int(index)], sign == ">", float(limit))]
        tightest: dict[tuple[str, bool], float] = {}
        for name, above, at in path:
            known = tightest.get((name, above), at)
            tightest[name, above] = max(known, at) if above else min(known, at)
        rules.add(tuple(sorted((*k, at) for k, at in tightest.items())))
    return rules


def fit_rule_ensemble(
    examples: DataFrame, stats: str = "stats", label: str = "label", *,
    trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7,
) -> RuleEnsemble:
    """Learn from all rows of ``examples``: a struct of statistics and a label 0 or 1.

    Rows with another or no label are left out. With one label or none to learn from, the
    ensemble has no rule and gives that label's probability, or a half.
    """
    names = examples.select(f"{stats}.*").columns
    rows = examples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), F.col(stats).alias("stats"))
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -20.0, 1.0: 20.0}[share], {})
    flat = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("label", "stats", "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(flat.select("label", "features"))
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    held = rows.select("label", *[rule_column(rule, "stats").cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    vectors = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(vectors)
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w}
    return RuleEnsemble(float(model.intercept), weights)
