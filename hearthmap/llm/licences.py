"""Recognising licence notices sentence by sentence (German, Manabe and Inoue, 2010), in column expressions alone."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from hearthmap.llm.documents import repartition_small_corpus, text_or_empty
from hearthmap.llm.licence_rules import (
    CATEGORIES,
    LEGAL_TERMS,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from hearthmap.operators.columns import with_columns_evaluated_once

# Sentences end at a stop before white space, except in "v. 2.0", or at a line that is blank but for comment marks.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;%-]*+\n"
_SEPARATOR_PATTERN = r"[^a-z0-9.]++|(?<!\d)\.|\.(?!\d)"


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = LICENCE_RULES,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> DataFrame:
    """Report the licences that each document states, in one pass without a shuffle.

    Each sentence that has a legal term is normalised and mapped to the identifiers of the known ``sentences`` in it, or
    to ``UNKNOWN``. The ``rules`` are then matched, in order, against the document's sequence of identifiers. An unknown
    sentence breaks a sequence, so a licence with an added clause is not taken for the standard one.

    The columns are ``doc_id``, the distinct ``licences`` in order of appearance, the most restrictive ``category``
    among them, and the ``evidence``: each legal ``sentence`` with its ``identifiers``. Without a licence the category
    is ``unknown`` if there is any evidence and ``none`` otherwise, as for null and empty texts.
    """
    rows = repartition_small_corpus(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    rows = with_columns_evaluated_once(rows, {"text": lower("text")})

    # A term may be wrapped over two lines, so raw text is searched only for its longest word.
    hints = {max(term.split(), key=len) for term in legal_terms}
    hinted = F.filter(
        split("text", _SENTENCE_END_PATTERN),
        lambda sentence: _contains_any(sentence, hints),
    )
    legal = F.filter(
        transform(hinted, _normalise_sentence),
        lambda sentence: _contains_any(sentence, legal_terms),
    )
    evidence = transform(
        legal,
        lambda sentence: struct(
            sentence.alias("sentence"),
            _extract_identifiers(sentence, sentences).alias("identifiers"),
        ),
    )
    rows = rows.select(
        "doc_id", when(_contains_any(col("text"), hints), evidence).alias("evidence")
    )
    rows = with_columns_evaluated_once(rows, {"evidence": col("evidence")})
    rows = with_columns_evaluated_once(
        rows, {"matches": _apply_licence_rules(flatten("evidence.identifiers"), rules)}
    )

    strictness = array_max(
        regexp_extract_all("matches", lit(r"\[(\d+) ")).cast("array<int>")
    )
    licences = array_distinct(regexp_extract_all("matches", lit(r"\[\d+ ([^\]]+)\]")))
    unmatched = when(size("evidence") > 0, "unknown").otherwise("none")
    return rows.select(
        "doc_id",
        coalesce(licences, array()).alias("licences"),
        coalesce(get(lit(list(CATEGORIES)), strictness), unmatched).alias("category"),
        coalesce("evidence", array()).alias("evidence"),
    )


def _contains_any(text: Column, terms: Sequence[str] | set[str]) -> Column:
    return reduce(operator.or_, [text.contains(term) for term in sorted(terms)])


def _normalise_sentence(sentence: Column) -> Column:
    words = regexp_replace(
        regexp_replace(sentence, r"(?<=\d)\+", " or later"), _SEPARATOR_PATTERN, " "
    )
    return replace(
        trim(regexp_replace(words, " ++", " ")), lit("licenc"), lit("licens")
    )


def _extract_identifiers(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The identifiers in a normalised sentence, in their order there, as ``NAME`` or ``NAME=version``."""
    for name, pattern in sentences.items():
        # The empty group stands in for the version where a pattern has none.
        sentence = regexp_replace(sentence, rf"\b(?:{pattern})\b()", f"<{name}=$1>")
    tagged = regexp_replace(
        replace(sentence, lit("=>"), lit(">")), r"=(\d+)>", "=$1.0>"
    )
    return regexp_extract_all(
        regexp_replace(tagged, "^[^<]*+$", "<UNKNOWN>"), lit("<([^>]+)>")
    )


def _apply_licence_rules(identifiers: Column, rules: Sequence[LicenceRule]) -> Column:
    """The sequence of identifiers as text, with ``[strictness licence]`` in place of each run that a rule matches."""
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    for rule in rules:
        steps = []
        for step in rule.sequence.split():
            tag = "<" + step.removesuffix("?").replace("=", r"=([\d.]+)") + ">"
            steps.append(f"(?:{tag})?" if step.endswith("?") else tag)
        found = f"[{CATEGORIES.index(rule.category)} {rule.licence.format('$1')}]"
        sequence = regexp_replace(sequence, "".join(steps), found)
    return sequence
