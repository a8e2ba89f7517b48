"""Text quality rules, evaluated into a table of metrics and a bitmask of failed rules.

Scanning the texts is the expensive step, so each rule is evaluated once and the metrics table is
persisted. Policies and ablations then only need the bitmask. Only Spark built-ins are used.

Null or blank text has no words and fails ``too_short``. Each row is evaluated independently on its
full text, so duplicate rows and null ids need no special handling. Extra columns are ignored.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortqc.functions.arrays import evaluate_once
from cohortqc.llm.expressions import covered_length, indices, let

REPEAT_WINDOW = 8

# Failure predicates over a text's metrics struct. A rule's index is its bit position in persisted
# ``failed_bits`` values, so new rules must be appended at the end.
QUALITY_RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda text: text.n_words < 20,
    "repeated_windows": lambda text: 100 * text.n_repeat_words > 30 * text.n_words,
    "symbol_heavy": lambda text: 100 * text.n_symbols > 20 * text.n_words,
    "letterless_words": lambda text: 100 * text.n_letterless_words > 40 * text.n_words,
    "odd_word_length": lambda text: ~text.word_chars.between(
        2 * text.n_words, 12 * text.n_words
    ),
    "shouting": lambda text: 100 * text.n_capitals > 40 * text.word_chars,
    "duplicate_lines": lambda text: 100 * text.n_dup_lines > 50 * text.n_lines,
    "garbled": lambda text: 100 * text.n_unprintable > 2 * text.word_chars,
    "stuttering": lambda text: 100 * text.n_echo_words > 30 * text.n_words,
    "unpunctuated_lines": lambda text: 100 * text.n_sentence_lines < 10 * text.n_lines,
    "bullet_lines": lambda text: 100 * text.n_bullet_lines > 90 * text.n_lines,
    "ellipsis_lines": lambda text: 100 * text.n_ellipsis_lines > 30 * text.n_lines,
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask of the named rules. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(QUALITY_RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_minor = bit_count(failed_bits.bitwiseAND(rule_bitmask(self.minor)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_short", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "letterless_words",
        "odd_word_length",
        "shouting",
        "duplicate_lines",
        "garbled",
        "stuttering",
    ),
    minor=("unpunctuated_lines", "bullet_lines", "ellipsis_lines"),
    tolerated=1,
)


def compute_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failed_bits`` for each input row."""
    return _evaluate_rules(docs_df).select("doc.doc_id", "measured.*", "failed_bits")


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and the first rejection ``reason`` to a metrics table.

    Existing columns with these names, e.g. from another policy, are overwritten.
    """
    failed_bits = col("failed_bits")
    failed_rules = (
        when(_fails_rule(failed_bits, rule), rule)
        for rule in (*policy.fatal, *policy.minor)
    )
    reason = when(
        ~policy.keeps(failed_bits), coalesce(*failed_rules, lit(None).cast("string"))
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(failed_bits),
            "policy_version": lit(policy.version),
            "reason": reason,
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure the effect of each ``rule`` on a policy. Empty input yields no rows.

    ``n_failed`` counts the texts that fail the rule, and ``n_rescued`` the rejected texts that
    would be kept without it. ``ever_with_bits`` is the bitmask of other rules failed by any text
    that fails this one, and ``always_with_bits`` of those failed by all such texts.
    """
    rule_bits = create_map(
        *(lit(item) for rule in QUALITY_RULES for item in (rule, rule_bitmask([rule])))
    )
    failed_bits = col("failed_bits")
    rule_bit = col("bit")
    is_failed = failed_bits.bitwiseAND(rule_bit) != 0
    other_bits = failed_bits.bitwiseAND(bitwise_not(rule_bit))
    is_kept_if_disabled = ~policy.keeps(failed_bits) & policy.keeps(other_bits)
    return (
        metrics_df.groupBy("failed_bits")
        .count()
        .select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(when(is_failed, col("count")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_kept_if_disabled, col("count")).otherwise(0)).alias(
                "n_rescued"
            ),
            bit_or(when(is_failed, other_bits)).alias("ever_with_bits"),
            bit_and(when(is_failed, other_bits)).alias("always_with_bits"),
        )
    )


def drop_rejected(
    docs_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the accepted rows unchanged. Rules are evaluated inline, so there is no shuffle."""
    return (
        _evaluate_rules(docs_df)
        .filter(policy.keeps(col("failed_bits")))
        .select("doc.*")
    )


def is_accepted(text: Column, policy: QualityPolicy = CURRENT_POLICY) -> Column:
    """Return the policy check as a boolean column, for use on only some rows (e.g. modified ones)."""
    return let(let(let(text, _text_metrics), _compute_failed_bits), policy.keeps)


def _fails_rule(failed_bits: Column, rule: str) -> Column:
    return failed_bits.bitwiseAND(rule_bitmask([rule])) != 0


def _evaluate_rules(docs_df: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with its metrics (``measured``) and ``failed_bits``."""
    metrics = evaluate_once(_text_metrics(col("text"))).alias("measured")
    metrics_df = docs_df.select(struct("*").alias("doc"), metrics)
    return metrics_df.withColumn("failed_bits", _compute_failed_bits(col("measured")))


def _compute_failed_bits(measured: Column) -> Column:
    return sum(
        predicate(measured).cast("long") * rule_bitmask([rule])
        for rule, predicate in QUALITY_RULES.items()
    )


def _text_metrics(text: Column) -> Column:
    text = coalesce(text, lit(""))
    words = array_remove(split(text, r"\s"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        words,
        lambda words: let(
            lines, lambda lines: _build_metrics_struct(text, words, lines)
        ),
    )


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(concat(lit(" "), text, lit("\n")), lit(pattern))

    def count_lines_ending_with(pattern: str) -> Column:
        suffixes = transform(
            lines, lambda line: right(rtrim(line, lit(" \t\r")), lit(3))
        )
        return size(F.filter(suffixes, lambda suffix: suffix.rlike(f"({pattern})$")))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_letterless_words": count_matches(r"\s[^\s\p{L}]++(?=\s)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_unprintable": count_matches(r"[\x00-\x08\x0E-\x1F\x{FFFD}]"),
        "n_lines": size(lines),
        "n_sentence_lines": count_lines_ending_with("[.!?。\"'”»)]"),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _window_hashes(words: Column) -> Column:
    starts = indices(size(words) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal hashes adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                get(sorted_windows, i - 1).hash, get(sorted_windows, i + 1).hash
            )

        return F.filter(sorted_windows, is_duplicate).start

    indexed_windows = transform(
        windows, lambda key, i: struct(key.alias("hash"), i.alias("start"))
    )
    n_covered = covered_length(
        let(sort_array(indexed_windows), find_duplicate_starts), REPEAT_WINDOW
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)
