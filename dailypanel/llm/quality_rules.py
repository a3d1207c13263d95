"""Quality rules: text statistics and a learned decision list, all as Spark expressions.

A decision list is an ordered list of rules; a text is rejected by the first
whose conditions it meets. Rules are learned by sequential covering from
labelled statistics: grow a conjunction of thresholds on one part of the
labelled rows, prune it on the other, keep it if it is precise enough, take
away what it covers, and go on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read

BLANKS = r"[ \x09-\x0D]+"
#: Labelled rows that a decision list is fitted on, at most: those with the smallest hashed ids.
FIT_ROWS = 20_000
#: Shares that the learned rules test; each is a count divided by the words or characters.
FEATURES = {
    "symbol_share": "n_symbols / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_words",
    "word_length": "word_chars / n_words",
    "upper_share": "n_upper / word_chars",
    "mark_share": "n_marks / n_words",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return row[self.feature] > self.threshold if self.above else row[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _with_values(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are computed once per row.

    A later filter on a plain column is pushed below it and computes it again,
    inside lambdas even once per element; one on a generated column stays above.
    """
    return df.drop(*values).select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of each ``text``; a null text has no words.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words that lie
    in a three-word window found at least twice in the text; windows are compared by hash.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words, lines, windows = F.col("_words"), F.col("_lines"), F.col("_windows")
    hashed = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(*[F.element_at(words, i + k) for k in range(3)]).alias("hash"), i.alias("at")))
    same = lambda i, j: F.coalesce(F.get(windows, i)["hash"] == F.get(windows, j)["hash"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(i, i - 1) | same(i, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(*[w["at"] + k for k in range(3)]))))
    split = _with_values(
        documents, _words=F.array_remove(F.split(text, BLANKS), ""),
        _lines=F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \x09-\x0D]")))
    sorted_windows = _with_values(split, _windows=F.when(F.size(words) > 3, F.sort_array(hashed)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(windows.isNull(), 0).otherwise(F.size(covered)),
    }
    return (_with_values(sorted_windows, **{name: count.cast("long") for name, count in counts.items()})
            .drop("_words", "_lines", "_windows"))


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the shares of ``FEATURES``; 0 for a text without words."""
    return statistics.withColumns({name: F.coalesce(F.expr(f"try_divide({share.replace(' / ', ', ')})"), F.lit(0.0))
                                   for name, share in FEATURES.items()})


def _covered(rows: Sequence[dict], rule: Rule) -> list[dict]:
    return [row for row in rows if all(c.holds(row) for c in rule)]


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """FOIL's information gain of narrowing a rule, from counts of (bad, good) rows."""
    if not after[0]:
        return -1.0
    return after[0] * (math.log2(after[0] / sum(after)) - math.log2(before[0] / sum(before)))


def _count(rows: Sequence[dict]) -> tuple[int, int]:
    bad = sum(row["bad"] for row in rows)
    return bad, len(rows) - bad


def _best_condition(rows: Sequence[dict], steps: int) -> tuple[float, Condition | None]:
    """The threshold with the highest gain, among the quantiles of each feature over the bad rows."""
    total, best = _count(rows), (0.0, None)
    for feature in FEATURES:
        values = sorted(row[feature] for row in rows if row["bad"])
        cuts = sorted({values[i * (len(values) - 1) // steps] for i in range(steps + 1)})
        for above in (True, False):
            for cut in cuts:
                condition = Condition(feature, above, cut - 1e-9 if above else cut)
                gain = _gain(total, _count([row for row in rows if condition.holds(row)]))
                if gain > best[0] + 1e-9:
                    best = gain, condition
    return best


def learn_rules(rows: Sequence[dict], precision: float = 0.95, least: int = 5, steps: int = 12) -> list[Rule]:
    """Ordered rules for the rows whose ``bad`` is true.

    Every third row is kept for pruning. A rule stays if, over all rows left,
    it covers ``least`` bad ones and is right in ``precision`` of its cases;
    learning ends with the first rule that is not.
    """
    rules: list[Rule] = []
    left = list(rows)
    while True:
        grow, prune = [r for i, r in enumerate(left) if i % 3], left[::3]
        rule: Rule = ()
        while (now := _covered(grow, rule)) and 0 < _count(now)[0] < len(now) and len(rule) < 4:
            gain, condition = _best_condition(now, steps)
            if condition is None:
                break
            rule += (condition,)
        worth = lambda r: (lambda c: (c[0] - c[1]) / max(1, sum(c)))(_count(_covered(prune, r)))
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        bad, good = _count(_covered(left, rule)) if rule else (0, 0)
        if bad < least or bad < precision * (bad + good):
            return rules
        rules.append(rule)
        left = [row for row in left if not all(c.holds(row) for c in rule)]


def rejected_by(rules: Sequence[Rule]) -> Column:
    """Number of the first rule that a row meets, from 1, as one conditional expression; null if none."""
    tests = [reduce(lambda a, b: a & b, [c.column() for c in rule]) for rule in rules]
    return F.coalesce(*[F.when(test, F.lit(i + 1)) for i, test in enumerate(tests)], F.lit(None).cast("int"))


def fit_rules(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from labelled documents (``labels``: doc_id, quality 0 or 1; rows without either are ignored).

    At most ``FIT_ROWS`` labels are used, those with the smallest hashed ids, so
    that the set is the same in every run; only their counts reach the driver.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg((F.min("quality") == 0).alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    rows = (with_features(text_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))
            .where("n_words >= 50").select("doc_id", "bad", *FEATURES).collect())
    return learn_rules([row.asDict() for row in sorted(rows, key=lambda r: r.doc_id)])


def judge_documents(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Statistics and verdict of every row.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. ``rule`` is the first learned rule that rejects the text, and
    ``kept`` is true if neither does. Columns of ``documents`` with these
    names are replaced.
    """
    judged = with_features(text_statistics(documents))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed).withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document, with rules learned from the labelled ones."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    rules = fit_rules(documents, read(spark, tables_dir, "labels"))
    return judge_documents(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
