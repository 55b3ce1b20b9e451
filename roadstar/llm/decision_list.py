"""Quality rules: an ordered list of threshold conditions learned by sequential covering.

Each rule is a conjunction of conditions such as ``upper_share > 0.4``. A rule
is grown on two thirds of the labelled rows, condition by condition, by
information gain, then pruned on the other third; the junk rows that it covers
leave the sample and the next rule is learned from the rest. The list is
applied as one Spark conditional expression, so scoring a corpus is a plain
column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tables import bounded_sample, labelled, stored
from roadstar.llm.text_statistics import text_statistics

MAX_LABELLED = 20_000
"""Labelled documents that the rules are learned from, at most (about)."""
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
"""A rule must be right this often on the rows held back for pruning."""
THRESHOLDS = 32
"""Candidate thresholds per feature: quantiles of the junk and of the other rows."""
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0)).cast("double")


FEATURES: dict[str, Column | None] = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
}
"""Each feature is the first count over the second; 0 where the second is 0."""


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def test(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = _share(*FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        out &= condition.test(rows)
    return out


def _grow(rows: dict[str, np.ndarray], junk: np.ndarray) -> Rule:
    """Add the condition with the largest gain until only junk is covered."""
    rule: Rule = ()
    inside = np.ones(len(junk), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~junk).any():
        p, n = (inside & junk).sum(), (inside & ~junk).sum()
        best, best_gain = None, 1e-9
        for name, values in rows.items():
            bad, good = np.sort(values[inside & junk]), np.sort(values[inside & ~junk])
            cuts = np.unique(np.quantile(np.concatenate([bad, good]), np.linspace(0, 1, THRESHOLDS)))
            cuts = np.unique(np.concatenate([cuts, np.quantile(bad, np.linspace(0, 1, THRESHOLDS)), good[[0, -1]]]))
            low_bad, low_good = np.searchsorted(bad, cuts, "right"), np.searchsorted(good, cuts, "right")
            for above in (True, False):
                p1, n1 = (p - low_bad, n - low_good) if above else (low_bad, low_good)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p1 > 0, p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))), 0)
                k = int(gain.argmax())
                if gain[k] > best_gain:
                    best, best_gain = Condition(name, above, float(cuts[k])), gain[k]
        if best is None:
            break
        rule += (best,)
        inside &= best.test(rows)
    return rule


def _worth(rule: Rule, rows: dict[str, np.ndarray], junk: np.ndarray) -> float:
    inside = _covered(rule, rows)
    p, n = (inside & junk).sum(), (inside & ~junk).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(rows: dict[str, np.ndarray], junk: np.ndarray) -> list[Rule]:
    """Ordered rules that mark junk, from feature arrays and a boolean label.

    Without junk rows, or without any other row, the list is empty.
    """
    rules: list[Rule] = []
    if junk.all():
        return rules
    prune = np.random.Generator(np.random.PCG64(7)).random(len(junk)) < 1 / 3
    left = np.ones(len(junk), bool)
    while len(rules) < MAX_RULES and (left & junk & ~prune).any():
        part = lambda mask: ({k: v[mask] for k, v in rows.items()}, junk[mask])
        rule = _grow(*part(left & ~prune))
        held = part(left & prune) if (left & prune & junk).any() else part(left)
        while len(rule) > 1 and _worth(rule[:-1], *held) >= _worth(rule, *held):
            rule = rule[:-1]
        if not rule or (_worth(rule, *held) + 1) / 2 < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, rows)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True to keep: false at the first rule that matches, as one conditional expression."""
    out: Column | None = None
    for rule in rules:
        matches = F.lit(True)
        for condition in rule:
            matches = matches & condition.column()
        out = F.when(matches, F.lit(False)) if out is None else out.when(matches, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def base_failed() -> Column:
    """Too short, or half of its words lie in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def quality_rules(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Counts and a keep-or-drop verdict for every document, and the rules learned.

    `labels` has `doc_id` and `quality` (1 good, 0 junk). Null texts count as
    empty and fail the base rule. Every row of `docs` gives one row, repeated
    rows included; with no usable labels the base rule decides alone.
    """
    counts = stored(text_statistics(docs), "text-statistics")
    known = counts.where(~base_failed()).join(labelled(labels, "quality"), "doc_id")
    known = bounded_sample(known, F.col("doc_id"), MAX_LABELLED)
    table = known.orderBy("doc_id").select("label", *[_share(*pair).alias(k) for k, pair in FEATURES.items()]).toPandas()
    rows = {k: table[k].to_numpy(np.float64) for k in FEATURES}
    rules = learn_rules(rows, table["label"].to_numpy() == 0) if len(table) else []
    failed = base_failed()
    return counts.withColumns({"base_failed": failed, "kept": ~failed & verdict(rules)}), rules
