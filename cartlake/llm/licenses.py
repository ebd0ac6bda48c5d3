"""Licence detection using templates compiled into word-level finite automata."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from cartlake.llm.corpus import read_corpus
from cartlake.llm.license_templates import PHRASES, TEMPLATES
from cartlake.llm.words import apply_text_udf, tokenize

_TEMPLATE_TOKEN_RE = re.compile(
    r"[\[\]]|<\w+:(?P<most>[0-9]+)>|[0-9A-Za-z|\x80-\U0010ffff]+"
)
_MATCH_SCHEMA = "struct<label: string, start: long, end: long, n_exact: int>"
# Number of exactly matched words that gives a confidence score of 0.5.
_HALF_CONFIDENCE_WORDS = 3


class TemplateAutomaton:
    """A template compiled into an NFA in which each state consumes one word.

    A state accepts one of its listed spellings, or any word if it is part of a wildcard. Optional
    groups and unused wildcard positions are skipped with epsilon transitions.
    """

    def __init__(self, label: str, template: str):
        self.label = label
        self._spellings, epsilon_transitions = _compile_template(template)
        self._final = len(self._spellings)
        self._ends_text = template.rstrip().endswith("$")
        self._reachable = {}
        for state in reversed(range(self._final + 1)):
            successor_closures = (
                self._reachable[end]
                for start, end in epsilon_transitions
                if start == state < end
            )
            self._reachable[state] = {state}.union(*successor_closures)

        initial_states = self._reachable[0]
        if self._final in initial_states or not all(
            self._spellings[state] for state in initial_states
        ):
            raise ValueError(
                f"the template of {label} must begin with wording of its own"
            )
        self._first_words = frozenset().union(
            *(self._spellings[state] for state in initial_states)
        )
        self.mandatory = [
            spellings
            for state, spellings in enumerate(self._spellings)
            if spellings
            and not any(start <= state < end for start, end in epsilon_transitions)
        ]

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, int, int, int]]:
        """Yield (label, start, end, n_exact) for the longest match at each start, unless nested."""
        last_end = 0
        for start in [i for i, word in enumerate(words) if word in self._first_words]:
            if (match := self._longest(words, start)) and match[0] > last_end:
                last_end = match[0]
                yield self.label, start, *match

    def _longest(self, words: list[bytes], start: int) -> tuple[int, int] | None:
        longest_match = None
        exact_counts = dict.fromkeys(self._reachable[0], 0)
        for position in range(start, len(words)):
            next_counts = {}
            for state, count in exact_counts.items():
                spellings = self._spellings[state]
                if not spellings or words[position] in spellings:
                    for next_state in self._reachable[state + 1]:
                        next_counts[next_state] = max(
                            next_counts.get(next_state, 0), count + bool(spellings)
                        )
            if self._final in next_counts:
                match = position + 1, next_counts.pop(self._final)
                if not self._ends_text or match[0] == len(words):
                    longest_match = match
            if not (exact_counts := next_counts):
                break
        return longest_match


def _compile_template(
    template: str,
) -> tuple[list[frozenset[bytes]], list[tuple[int, int]]]:
    """Return each state's accepted spellings (empty for a wildcard) and the epsilon transitions."""
    spellings, epsilon_transitions, group_starts = [], [], []
    for token in _TEMPLATE_TOKEN_RE.finditer(template):
        current_state = len(spellings)
        if token[0] == "[":
            group_starts.append(current_state)
        elif token[0] == "]":
            if not group_starts:
                raise ValueError(f"a region ends that never began: {template}")
            epsilon_transitions.append((group_starts.pop(), current_state))
        elif token["most"]:
            spellings += [frozenset()] * int(token["most"])
            epsilon_transitions += [
                (state, len(spellings))
                for state in range(current_state + 1, len(spellings))
            ]
        else:
            spellings.append(frozenset(tokenize(token[0].encode())))
    if group_starts:
        raise ValueError(f"a region never ends: {template}")
    return spellings, epsilon_transitions


def license_matches(
    text: Column | str, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> Column:
    """Match text against (label, template) pairs and return a struct of `n_words` and `matches`.

    Each match has a `label`, zero-based word offsets `start` and `end` (exclusive), and `n_exact`,
    the number of words matched literally. Every mandatory word must match, so an automaton only
    runs on texts that contain all its mandatory words. Null is treated as empty text.
    """
    automata = [TemplateAutomaton(label, template) for label, template in templates]
    vocabulary = frozenset().union(
        *(words for automaton in automata for words in automaton.mandatory)
    )

    def find_matches(content: bytes) -> tuple[int, list[tuple]]:
        words = tokenize(content)
        is_missing = vocabulary.intersection(words).isdisjoint
        candidates = (
            automaton
            for automaton in automata
            if not any(map(is_missing, automaton.mandatory))
        )
        return len(words), [
            match for automaton in candidates for match in automaton.matches(words)
        ]

    return apply_text_udf(
        find_matches, f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>", text
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's generic phrase positions and labels, all matched `labels`, and a `score`.

    The score is 0 without a match and approaches 1 as the highest exact word count grows. Rows are
    processed independently, so duplicate rows and null ids are preserved.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches_df = read_corpus(spark, folder).select(
        "doc_id", license_matches("text").alias("found")
    )
    matches = col("found.matches")
    phrase_matches = F.filter(
        matches, lambda match: match["label"].isin(*dict(PHRASES))
    )
    n_exact = coalesce(array_max(matches["n_exact"]), lit(0))
    return matches_df.select(
        "doc_id",
        "found.n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        (n_exact / (n_exact + _HALF_CONFIDENCE_WORDS)).alias("score"),
    )
