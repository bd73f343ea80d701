"""Heuristic quality rules, run as a short-circuit cascade of Spark SQL expressions.

A document is rejected if any rule rejects it, so rule order affects cost but never which documents
pass. The cascade is ordered greedily on a sample: each step picks the rule that rejects the most
remaining documents per second of evaluation time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sparkfit.llm.columns import (
    WORD,
    bind_once,
    select_corpus_columns,
    hash_sample,
    positions,
    text_or_empty_string,
    extract_words,
)
from sparkfit.runtime.frames import cached

REPEAT_WINDOW = 8
SAMPLE_SIZE = 2000
TIMING_TASKS = 4
# Common English insults, in alphabetical order.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()


@dataclass(frozen=True)
class Text:
    """Input to a rule: the text, its words, and lookup of any of the ``METRICS`` by name.

    Metrics are computed on demand unless ``known`` provides a precomputed column.
    """

    text: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name] if name in self.known else METRICS[name](self).cast("long")
        )

    def count(self, char_class: str) -> Column:
        """Count the characters that match a regex character class."""
        return length(self.text) - length(
            regexp_replace(self.text, f"{char_class}+", "")
        )


def _count_duplicates(values: Column) -> Column:
    return bind_once(values, lambda array: size(array) - size(array_distinct(array)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    A cheap hash check rules out most texts. Only the rest need their n-grams built and sorted.
    """
    starts = positions(size(words) - REPEAT_WINDOW + 1)

    def hash_ngrams(hashes: Column) -> Column:
        return transform(
            starts, lambda pos: xxhash64(F.slice(hashes, pos + 1, REPEAT_WINDOW))
        )

    def build_ngram(pos: Column) -> Column:
        phrase = array_join(F.slice(words, pos + 1, REPEAT_WINDOW), " ")
        return struct(phrase.alias("phrase"), pos.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_ngrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        word_counts = transform(
            dup_starts,
            lambda pos, i: least(get(dup_starts, i + 1) - pos, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    may_have_repeats = (
        _count_duplicates(
            bind_once(transform(words, lambda word: xxhash64(word)), hash_ngrams)
        )
        > 0
    )
    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return when(
        may_have_repeats,
        bind_once(bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_insults(words: Column) -> Column:
    def is_insult(word: Column) -> Column:
        return lower(rtrim(word, lit(".,;:!?"))).isin(INSULTS)

    return size(F.filter(words, is_insult))


METRICS: dict[str, Callable[[Text], Column]] = {
    "n_words": lambda t: size(t.words),
    "word_chars": lambda t: length(array_join(t.words, "")),
    "n_symbols": lambda t: t.count("[#*$%&|<>]"),
    "n_dup_lines": lambda t: _count_duplicates(
        F.filter(split(t.text, "\n"), lambda line: line.rlike(WORD))
    ),
    "n_repeat_words": lambda t: _count_repeated_words(t.words),
    "n_capitals": lambda t: t.count(r"\p{Lu}"),
    "n_digits": lambda t: t.count("[0-9]"),
    "n_stutters": lambda t: _count_consecutive_repeats(t.words),
    "n_insults": lambda t: _count_insults(t.words),
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a text when true. A null result does not reject it."""

    name: str
    rejects: Callable[[Text], Column]


BASE_RULES = (
    Rule("too_short", lambda t: t["n_words"] < 20),
    Rule("repeated_phrases", lambda t: 100 * t["n_repeat_words"] > 30 * t["n_words"]),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 100 * t["n_symbols"] > 10 * t["n_words"]),
    Rule("shouting", lambda t: 100 * t["n_capitals"] > 40 * t["word_chars"]),
    Rule("digits", lambda t: 100 * t["n_digits"] > 40 * t["word_chars"]),
    Rule("stutter", lambda t: 100 * t["n_stutters"] > 30 * t["n_words"]),
    Rule("repeated_lines", lambda t: 2 * t["n_dup_lines"] > size(split(t.text, "\n"))),
    Rule(
        "word_length",
        lambda t: ~try_divide(t["word_chars"], t["n_words"]).between(2, 20),
    ),
)
# Excluded from the standard rules because it checks content rather than structure.
ABUSE_RULE = Rule("abuse", lambda t: t["n_insults"] >= 2)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost and its rejection rate on the documents that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily by rejections per second, breaking ties by cost and then input order.

    ``outcome_counts`` maps each tuple of per-rule rejection flags to a document count, so a rule
    is scored only on documents that passed all earlier rules.
    """
    steps, pending, remaining = [], list(range(len(rules))), dict(outcome_counts)
    while pending:
        rejections = {
            i: sum(n for outcome, n in remaining.items() if outcome[i]) for i in pending
        }
        best = max(pending, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejections[best] / max(sum(remaining.values()), 1),
            )
        )
        pending.remove(best)
        remaining = {
            outcome: n for outcome, n in remaining.items() if not outcome[best]
        }
    return steps


def _bind_text_context(
    build_expr: Callable[[Text], Column], measured: Sequence[str] = ()
) -> Column:
    text = text_or_empty_string()
    precomputed = {name: col(name) for name in measured}
    return bind_once(
        extract_words(text), lambda words: build_expr(Text(text, words, precomputed))
    )


def first_rejecting_rule(rules: Sequence[Rule], measured: Sequence[str] = ()) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are skipped."""

    def build_cascade(text: Text) -> Column:
        rejection_reasons = (when(rule.rejects(text), rule.name) for rule in rules)
        return coalesce(*rejection_reasons, lit(None).cast("string"))

    return _bind_text_context(build_cascade, measured)


def plan_cascade(
    sample_df: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    measured: Sequence[str] = (),
) -> list[CascadeStep]:
    """Time the rules on a small sample of documents, count their rejections, and order them.

    ``measured`` lists metrics that already exist as columns and so add no evaluation cost.
    """
    with cached(
        sample_df.select("text", *measured).repartition(TIMING_TASKS)
    ) as sample_df:

        def evaluate_rules(text: Text) -> Column:
            return F.array(*(rule.rejects(text).eqNullSafe(True) for rule in rules))

        def time_predicate(predicate: Callable[[Text], Column]) -> float:
            writer = (
                sample_df.select(_bind_text_context(predicate, measured))
                .write.format("noop")
                .mode("append")
            )
            start_time = time.perf_counter()
            writer.save()
            return time.perf_counter() - start_time

        outcome_counts = (
            sample_df.groupBy(_bind_text_context(evaluate_rules, measured))
            .count()
            .collect()
        )
        baseline_cost = time_predicate(lambda text: size(text.words) < 0)
        # Floor each cost at 5% of the baseline, since smaller values are lost in timing noise.
        costs = [
            max(time_predicate(rule.rejects) - baseline_cost, baseline_cost / 20)
            for rule in rules
        ]
    return order_rules(
        rules, costs, {tuple(outcome): count for outcome, count in outcome_counts}
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the metrics in ``measures``, ``rejected_by`` and ``kept`` for every row.

    ``kept`` depends only on the text. If several rules would reject it, ``rejected_by`` is the
    first in this run's cascade order. Null or empty text counts as too short. Each row is evaluated
    in full and independently, so duplicate rows, null ids, extra columns and empty input need no
    special handling. Only the ``sample_size`` documents used to order the rules are shuffled.
    """

    def compute_metrics(text: Text) -> Column:
        return F.array(struct(*(text[name].alias(name) for name in measures)))

    corpus_df = select_corpus_columns(documents)
    sample_df = hash_sample(corpus_df, sample_size)
    if measures:
        corpus_df, sample_df = (
            df.select("*", inline(_bind_text_context(compute_metrics)))
            for df in (corpus_df, sample_df)
        )
    ordered_rules = [
        step.rule for step in plan_cascade(sample_df, rules, measured=measures)
    ]
    evaluated_df = corpus_df.select(
        "doc_id",
        *measures,
        first_rejecting_rule(ordered_rules, measures).alias("rejected_by"),
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    sample_df = hash_sample(select_corpus_columns(documents), sample_size)
    ordered_rules = [step.rule for step in plan_cascade(sample_df, rules)]
    return documents.filter(first_rejecting_rule(ordered_rules).isNull())
