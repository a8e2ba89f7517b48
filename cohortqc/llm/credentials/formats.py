"""Learn credential formats from labelled strings and score candidates against them."""

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    inline,
    isnull,
    row_number,
    split,
    translate,
    xxhash64,
)

from cohortqc.llm.credentials.automata import (
    END_SYMBOL,
    Automaton,
    alphabet,
    cost_in_bits,
    infer_automaton,
)
from cohortqc.operators.tasks import repartition_and_group

# Character classes of the background model. Any other symbol used by a format gets its own class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *"+/_.=-",
)
_TRANSITIONS_SCHEMA = (
    "kind string, state bigint, symbol string, following bigint, bits double"
)


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential kind, plus a background model (``ordinary``) for other strings."""

    kinds: dict[str, Automaton]
    ordinary: Automaton

    def best_fit(self, candidate: str) -> tuple[str | None, float]:
        """Return the most likely kind and its log2 likelihood ratio against the background model."""
        costs = (
            (cost_in_bits(automaton, candidate), kind)
            for kind, automaton in self.kinds.items()
        )
        cost, kind = min(costs, default=(math.inf, None))
        if math.isinf(cost):
            return None, -math.inf
        return kind, cost_in_bits(self.ordinary, candidate) - cost


def fit_formats(examples: DataFrame, max_examples: int = 2000) -> CredentialFormats:
    """Fit formats to the ``value`` and ``kind`` columns. A null ``kind`` marks a non-credential.

    Each kind is inferred in a single task from at most ``max_examples`` distinct values. Provide
    a few hundred per kind: an automaton trained on only a few examples just memorizes them.
    """
    examples = examples.select("kind", "value").dropna(subset=["value"]).distinct()
    sample_rank = row_number().over(
        Window.partitionBy("kind").orderBy(xxhash64("value"), "value")
    )
    sample = (
        examples.dropna()
        .withColumn("draw", sample_rank)
        .filter(col("draw") <= max_examples)
    )
    automata = defaultdict(dict)
    transitions = (
        repartition_and_group(sample, ["kind"])
        .applyInArrow(_infer_transitions, _TRANSITIONS_SCHEMA)
        .toArrow()
    )
    for kind, state, symbol, next_state, bits in zip(*transitions.to_pydict().values()):
        automata[kind][state, symbol] = next_state, bits
    extra_symbols = (
        set().union(*map(alphabet, automata.values())).difference(*_CHAR_CLASSES)
    )
    background = _fit_char_class_chain(
        examples.filter(isnull("kind")), (*_CHAR_CLASSES, *sorted(extra_symbols))
    )
    return CredentialFormats(dict(automata), background)


def _infer_transitions(sample: pa.Table) -> pa.Table:
    automaton = infer_automaton(sorted(sample["value"].to_pylist()))
    kind = sample["kind"][0].as_py()
    rows = (
        (kind, *state_symbol, *transition)
        for state_symbol, transition in automaton.items()
    )
    return pa.table(list(zip(*rows)), ["kind", "state", "symbol", "following", "bits"])


def _fit_char_class_chain(
    negatives: DataFrame, char_classes: Sequence[str]
) -> Automaton:
    """Fit a Markov chain over character classes. Add-one smoothing keeps every transition possible."""
    labels = [characters[0] for characters in char_classes]
    replacements = "".join(
        label * len(characters) for label, characters in zip(labels, char_classes)
    )
    encoded = split(translate("value", "".join(char_classes), replacements), "")
    origins = array_prepend(encoded, END_SYMBOL)
    targets = array_append(encoded, END_SYMBOL)
    bigrams = negatives.select(
        inline(arrays_zip(origins, targets)).alias("origin", "target")
    )
    valid_bigrams = bigrams.filter(
        col("origin").isin(END_SYMBOL, *labels)
        & col("target").isin(END_SYMBOL, *labels)
    )
    counts = {
        row[:2]: row[2]
        for row in valid_bigrams.groupBy("origin", "target").count().collect()
    }
    chain = {}
    for state, label in enumerate([END_SYMBOL, *labels]):
        smoothed_counts = [
            counts.get((label, next_label), 0) + 1
            for next_label in [*labels, END_SYMBOL]
        ]
        for next_state, (count, symbols) in enumerate(
            zip(smoothed_counts, [*char_classes, [END_SYMBOL]]), 1
        ):
            bits = math.log2(sum(smoothed_counts) / count * len(symbols))
            chain.update({(state, symbol): (next_state, bits) for symbol in symbols})
    return chain
