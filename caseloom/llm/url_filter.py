"""URL allowlist and blocklist filtering with a Bloom filter cascade, using only built-in functions.

Each URL is expanded into the few candidate keys that a matching rule could have. The first filter
contains the listed keys. The second contains the first filter's false positives in the corpus, the
third contains the listed keys that pass the second, and so on until no false positives remain
(Larisch et al., "CRLite", 2017). Membership is exact for the keys of that corpus and is a plain
column expression, so pages are neither joined nor shuffled. Filter size grows with the list, and
only logarithmically with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    call_function,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    forall,
    get,
    getbit,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from caseloom.functions.common import typed_literal, once, fill_null
from caseloom.llm.texts import get_passthrough_columns, lower_ascii, text_or_empty
from caseloom.sources.scratch import materialize

# A cascade takes a few bytes per rule and is embedded in the query plan, so each filter's size is
# checked before it is built. Longer rule lists are split into cascades applied in sequence.
RULES_PER_CASCADE = 1_000_000
MAX_FILTER_BYTES = 16 << 20
# Every URL is probed once per rule shape, and the shapes are also embedded in the query plan.
MAX_RULE_SHAPES = 100_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def url_host(url: str = "url") -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: str = "url") -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter in a cascade, with its bit array packed into 64-bit ``words``."""

    seed: int
    n_hashes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, n_hashes: int, seed: int) -> BloomLevel:
        """Build a filter on column ``key`` with a false positive rate of 1 in ``2 ** n_hashes``."""
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > MAX_FILTER_BYTES:
            raise ValueError(
                f"a filter of {n_keys} keys is too large; lower rules_per_cascade"
            )
        level = cls(seed, n_hashes, [0] * n_words)
        hash_inputs = keys.select(
            "key", explode(lit(list(range(n_hashes)))).alias("hash_no")
        )
        bits = hash_inputs.select(level._bit(col("key"), col("hash_no")).alias("bit"))
        words = bits.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(shiftleft(1L, bit % 64))")
        )
        for word_index, word in zip(*words.toArrow().to_pydict().values()):
            level.words[word_index] = word
        return level

    def may_hold(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. False positives are possible."""
        words = typed_literal(self.words, "array<bigint>")

        def is_set(bit: Column) -> Column:
            return getbit(get(words, shiftright(bit, 6)), bit % 64) == 1

        hash_indices = lit(list(range(self.n_hashes)))
        return forall(
            hash_indices, lambda hash_index: once(self._bit(key, hash_index), is_set)
        )

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed), hash_index, key), 64 * len(self.words)
        ).cast("int")


def build_cascade(
    listed: DataFrame, universe: DataFrame, n_hashes: int = 4
) -> list[BloomLevel]:
    """Build filters that separate the ``listed`` keys from all other keys in ``universe``.

    Both inputs have a ``key`` column. The first filter is sized to give about as many false
    positives as there are listed keys. Only those false positives and the listed keys are shuffled
    and materialized. Later filters use ``n_hashes`` hash functions.
    """
    n_listed = listed.count()
    if not n_listed:
        return []
    n_universe = universe.agg(approx_count_distinct(xxhash64("key"))).first()[0]
    n_first_level_hashes = max(1, round(math.log2(max(n_universe / n_listed, 1))))
    levels = [BloomLevel.of(listed, n_listed, n_first_level_hashes, seed=0)]

    positives = universe.filter(levels[0].may_hold(col("key"))).withColumn(
        "listed", lit(False)
    )
    combined = positives.unionByName(listed.withColumn("listed", lit(True)))
    candidates = materialize(
        combined.groupBy("key").agg(F.max("listed").alias("listed"))
    )
    members = candidates.filter("listed")
    false_positives = candidates.filter("not listed")
    while n_false_positives := false_positives.count():
        levels.append(
            BloomLevel.of(
                false_positives, n_false_positives, n_hashes, seed=len(levels)
            )
        )
        members, false_positives = false_positives, members.filter(
            levels[-1].may_hold(col("key"))
        )
    return levels


def is_listed(levels: Sequence[BloomLevel], key: Column) -> Column:
    """Test whether ``key`` is listed. Exact for the universe the cascade was built on.

    Each level corrects the false positives of the previous one.
    """
    return reduce(
        lambda acc, level: level.may_hold(key) & ~acc, reversed(levels), lit(False)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    passthrough_columns: Sequence[str] = ("page_id",),
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return each page's ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains when its path is a prefix of the page's path. The longest rule takes precedence;
    ties go to the longer host, then to block. Unmatched pages get ``default``, as do URLs that are
    null or have no ``://``. Rules without a host or a valid verdict are ignored, a null path
    matches all paths, and rules are deduplicated.

    Pages are not deduplicated: every row is classified, regardless of id or length. Empty input
    returns no rows, and other columns are dropped unless named in ``passthrough_columns``.
    """
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin("allow", "block")
    )
    rule_key = _build_rule_key(
        lower_ascii("host"), text_or_empty("path"), col("verdict")
    )
    listed = materialize(valid_rules.select(rule_key.alias("key")).distinct())
    n_buckets = math.ceil(listed.count() / rules_per_cascade)

    columns = get_passthrough_columns(passthrough_columns, _RESULT_COLUMNS)
    urls = pages.select(
        struct(*columns, url_host().alias("host"), url_path().alias("path")).alias(
            "page"
        ),
        lit(None).cast(listed.schema["key"].dataType).alias("best"),
    )
    buckets = (
        listed.filter(pmod(xxhash64("key"), n_buckets) == bucket)
        for bucket in range(n_buckets)
    )
    for i, (rule_batch, shapes) in enumerate(
        chain.from_iterable(map(_split_rules_by_shape, buckets))
    ):
        urls = _apply_rules(materialize(urls) if i else urls, rule_batch, shapes)
    rule = concat("best.host", "best.path").alias("rule")
    return urls.select(
        "page.*", rule, fill_null("best.verdict", default).alias("verdict")
    )


def _build_rule_key(host: Column, path: Column, verdict: Column) -> Column:
    """Encode a rule as a struct that compares greater for rules with higher precedence."""
    return struct(
        (length(host) + length(path)).alias("n_chars"),
        length(host).alias("host_chars"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _apply_rules(urls: DataFrame, listed: DataFrame, shapes: Column) -> DataFrame:
    """Update each page's ``best`` rule if a listed key with higher precedence matches."""

    def build_candidate_key(shape: Column) -> Column:
        host = call_function(
            "substring_index", col("page.host"), lit("."), -shape.n_labels
        )
        return _build_rule_key(host, left("page.path", shape.path_chars), shape.verdict)

    urls_with_keys = urls.withColumn("keys", transform(shapes, build_candidate_key))
    levels = build_cascade(
        listed, urls_with_keys.select(explode_outer("keys").alias("key"))
    )
    matching_keys = F.filter("keys", lambda key: is_listed(levels, key))
    return urls_with_keys.select(
        "page", greatest("best", array_max(matching_keys)).alias("best")
    )


def _split_rules_by_shape(
    listed: DataFrame, depth: int = 0
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield rule batches with their distinct shapes (host label count, path length, verdict).

    Batches with more than ``MAX_RULE_SHAPES`` shapes are recursively split in two by shape hash,
    until each is small enough for its own cascade.
    """
    shape_columns = [
        size(split("key.host", r"\.")).alias("n_labels"),
        length("key.path").alias("path_chars"),
        col("key.verdict"),
    ]
    shapes = listed.select(*shape_columns).distinct()
    rows = [row.asDict() for row in shapes.take(MAX_RULE_SHAPES + 1)]
    if len(rows) > MAX_RULE_SHAPES:
        is_lower_half = xxhash64(lit(depth), *shape_columns) < 0
        for predicate in (is_lower_half, ~is_lower_half):
            yield from _split_rules_by_shape(listed.filter(predicate), depth + 1)
    elif rows:
        yield listed, typed_literal(rows, f"array<{shapes.schema.simpleString()}>")
