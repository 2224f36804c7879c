"""Expressions that detect claims in a text that its evidence cannot support."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    rlike,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from caseloom.config import ClaimRule
from caseloom.functions import display
from caseloom.functions.common import case_when, typed_literal, once
from caseloom.functions.text import (
    WORD_CHARACTER,
    is_denial,
    matches,
    split_sentences,
    strip,
)

PRODUCT_PLACEHOLDER = "@PRODUCT@"
MAX_PHRASE_LENGTH = 100

_REGEX_FLAGS = "(?iU)"
_RULES_TYPE = (
    "array<struct<pattern_id:bigint,rule_name:string,pattern_index:int,reason:string>>"
)
_MATCHES_TYPE = "array<struct<gap:string,found:string>>"
_DENIED, _ASSERTED = "d", "a"

# Java's built-in word class includes combining marks and excludes numbers such as superscripts.
_WORD_BOUNDARY = "(?:(?<={0})(?!{0})|(?<!{0})(?={0}))".format(WORD_CHARACTER)
_WORD_ESCAPES = {
    r"\w": WORD_CHARACTER,
    r"\W": f"[^{WORD_CHARACTER}]",
    r"\b": _WORD_BOUNDARY,
    r"\B": f"(?!{_WORD_BOUNDARY})",
}
_ESCAPES_WITHOUT_BOUNDARIES = _WORD_ESCAPES | {r"\b": "", r"\B": ""}

# Matches one token of a simple regex and its optional quantifier.
_REGEX_TOKEN_PATTERN = re.compile(
    r"(\(\?:|\\[bBdDsSwW]|\[\^?+(?:\\[dsw]|[^][\\])+\]|"
    + PRODUCT_PLACEHOLDER
    + r"|[^][\\(?*+{}])"
    r"((?:[?*+]|\{\d+,?\d*\})[?+]?|)"
)
# Non-ASCII letters that match ASCII letters case-insensitively, and their ASCII equivalents.
_CASE_VARIANTS = "İıſK", "iisk"


def find_unsupported_claims(
    text: Column, product: Column, limitations: Column, rules: Sequence[ClaimRule]
) -> Column:
    """Return the rules that ``text`` violates, each with the first offending ``phrase``.

    Each text is prefiltered by each rule's keywords (see ``extract_prefilter_keywords``) and, on a
    hit, by patterns compiled once per task. Only for the few remaining candidate rules are matches
    mapped to their sentences, so that those in negated sentences can be ignored.
    """
    rule_table = typed_literal([asdict(rule) for rule in rules], _RULES_TYPE)
    limitations_text = lower(concat_ws(" ", limitations))
    matches_by_rule = {
        index: _extract_matches_with_gaps(
            text, _substitute_product(build_search_pattern(rule.regex), product)
        )
        for index, rule in enumerate(rules)
    }

    def prefilter_rules(lowercase_text: Column) -> Column:
        def has_keyword(rule: ClaimRule) -> Column:
            keywords = extract_prefilter_keywords(rule.regex)
            minimal_keywords = [
                kw
                for kw in keywords
                if not any(other in kw for other in keywords - {kw})
            ]
            return reduce(or_, map(lowercase_text.contains, sorted(minimal_keywords)))

        candidate_indices = [
            when(
                has_keyword(rule)
                & _is_candidate_rule(rule, text, product, limitations_text),
                index,
            )
            for index, rule in enumerate(rules)
        ]
        return array(*candidate_indices).cast("array<int>")

    def evaluate_rule(index: Column, mask: Column) -> Column:
        phrase = _find_first_unnegated_match(
            case_when(index, matches_by_rule).cast(_MATCHES_TYPE), mask
        )
        return get(rule_table, index).withField("phrase", phrase)

    def verify_candidates(candidates: Column) -> Column:
        mask = when(size(candidates) > 0, _build_negation_mask(text))
        claims = once(
            mask,
            lambda bound: transform(
                candidates, lambda index: evaluate_rule(index, bound)
            ),
        )
        return F.filter(claims, lambda claim: claim["phrase"].isNotNull())

    has_variants = text.rlike(f"[{_CASE_VARIANTS[0]}]")
    normalized_text = when(has_variants, translate(text, *_CASE_VARIANTS)).otherwise(
        text
    )
    candidate_indices = once(lower(normalized_text), prefilter_rules)
    return once(array_compact(candidate_indices), verify_candidates)


def extract_prefilter_keywords(regex: str) -> set[str]:
    """Return lowercase keywords such that every match of ``regex`` contains at least one.

    If they cannot be determined, as with flags or lookarounds, the set includes the empty string.
    """
    tokens = _tokenize_simple_regex(regex)
    return _extract_group_keywords(iter([*tokens, (")", "")])) if tokens else {""}


def build_search_pattern(regex: str) -> str:
    """Translate ``regex`` for Java, testing slow word boundaries only where the rest matches.

    This optimization requires a simple regex without possessive groups, since other patterns are
    not guaranteed to match once their boundaries are removed.
    """
    tokens = _tokenize_simple_regex(regex)
    exact = _translate_escapes(regex)
    if not tokens or any(
        token == ")" and quantifier[1:].endswith("+") for token, quantifier in tokens
    ):
        return exact
    relaxed = "".join(
        token + quantifier
        for token, quantifier in tokens
        if token not in (r"\b", r"\B")
    )
    return f"(?={_translate_escapes(relaxed)})(?:{exact})"


def _tokenize_simple_regex(regex: str) -> list[tuple[str, str]]:
    """Return (token, quantifier) pairs, or an empty list if the regex uses unsupported syntax."""
    tokens = _REGEX_TOKEN_PATTERN.findall(regex)
    return tokens if "".join(map("".join, tokens)) == regex else []


def _extract_group_keywords(tokens: Iterator[tuple[str, str]]) -> set[str]:
    """Collect the longest required keywords of each alternative, up to the closing parenthesis."""
    keywords, candidates, word = set(), [], ""
    for token, quantifier in tokens:
        is_letter = token.isascii() and token.isalpha() and not quantifier
        word = word + token.lower() if is_letter else ""
        candidates.append(_extract_group_keywords(tokens) if token == "(?:" else {word})
        if token in ("|", ")"):
            keywords |= max(candidates, key=lambda words: min(map(len, words)))
            candidates = []
        if token == ")":
            return {""} if quantifier else keywords
    return {""}


def _is_candidate_rule(
    rule: ClaimRule, text: Column, product: Column, limitations_text: Column
) -> Column:
    """Check whether the rule is enabled and may match anywhere in the text.

    Word boundaries are slow, so the pattern is tried without them first.
    """
    may_match = rlike(
        text,
        _substitute_product(
            _translate_escapes(rule.regex, _ESCAPES_WITHOUT_BOUNDARIES), product
        ),
    )
    if PRODUCT_PLACEHOLDER not in rule.regex:
        may_match &= text.rlike(_REGEX_FLAGS + build_search_pattern(rule.regex))
    return (
        may_match
        if rule.gate is None
        else may_match & limitations_text.contains(rule.gate)
    )


def _translate_escapes(regex: str, escapes: Mapping[str, str] = _WORD_ESCAPES) -> str:
    return re.sub(r"\\.", lambda escape: escapes.get(escape[0], escape[0]), regex)


def _substitute_product(regex: str, product: Column) -> Column:
    """Substitute the escaped product name into a regex. Return a literal if it has no placeholder."""
    first, *rest = (_REGEX_FLAGS + regex).split(PRODUCT_PLACEHOLDER)
    if not rest:
        return lit(first)
    escaped_product = display.text(
        "(?:", regexp_replace(product, r"\p{Punct}", r"\\$0"), ")"
    )
    return display.text(
        first, *(part for segment in rest for part in (escaped_product, segment))
    )


def _build_negation_mask(text: Column) -> Column:
    """Build a mask with one byte per character of ``text``, marking negated sentences."""
    sentence_masks = transform(
        split_sentences(text),
        lambda sentence: repeat(
            when(is_denial(sentence), _DENIED).otherwise(_ASSERTED), length(sentence)
        ),
    )
    return array_join(sentence_masks, "").cast("binary")


def _extract_matches_with_gaps(text: Column, pattern: Column) -> Column:
    """Pair each match (``found``) with the unmatched text before it (``gap``)."""
    return arrays_zip(
        split(text, pattern).alias("gap"), matches(text, pattern).alias("found")
    )


def _find_first_unnegated_match(matches_with_gaps: Column, mask: Column) -> Column:
    """Return the first match that starts outside a negated sentence, or null if there is none.

    Matches may span sentences, so the whole text is searched. A match's offset is the
    total length of the preceding gaps and matches.
    """

    def accumulate(acc: Column, match: Column) -> Column:
        start = acc["position"] + length(match["gap"])
        is_asserted = substring(mask, start, 1) == lit(_ASSERTED.encode())
        return struct(
            (start + length(match["found"])).alias("position"),
            coalesce(acc["phrase"], when(is_asserted, strip(match["found"]))).alias(
                "phrase"
            ),
        )

    initial_state = struct(
        lit(1).alias("position"), lit(None).cast("string").alias("phrase")
    )
    return aggregate(
        matches_with_gaps,
        initial_state,
        accumulate,
        lambda acc: _truncate_phrase(acc["phrase"]),
    )


def _truncate_phrase(phrase: Column) -> Column:
    truncated = display.text(substring(phrase, 1, MAX_PHRASE_LENGTH), "...")
    return when(length(phrase) > MAX_PHRASE_LENGTH, truncated).otherwise(phrase)
