"""Deduplicate passages across a corpus using content-defined chunking of lines.

A rolling hash is computed over each text's line hashes, with chunk boundaries at its local maxima.
Boundaries depend on only a few neighbouring lines, so a passage is split the same way at any
offset. A line that is unique in the corpus cannot belong to a duplicate chunk and also acts as a
boundary, which lets chunks end exactly where a shared passage does.

A duplicate passage can still be missed when its chunks differ at the edges, for example in a
document that is itself duplicated. A second pass therefore rechunks the first occurrence of each
chunk around the lines duplicated among those first occurrences, following Kruus et al., "Bimodal
Content Defined Chunking for Backup Streams" (2010). In this pass, a line long enough to be a
passage gets its own chunk.

Both passes miss a passage whose copies are chunked with different duplicated neighbours. An exact
pass therefore adds the shortest passage starting at each line, and the shortest ending there, as
extra chunks. These overlap and together fully cover every duplicate passage.

Candidate chunks are found using hashes only. Their texts are then compared byte by byte, and only
the first occurrence of each is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from caseloom.functions.common import once
from caseloom.llm.texts import (
    ID_COLUMNS,
    PACKED_COLUMNS,
    get_passthrough_columns,
    document_key,
    apply_preserving_columns,
)
from caseloom.operators.groups import skew_join_by_size, first_row_per_group
from caseloom.sources.scratch import materialize

# Split before each non-blank line, so blank lines stay attached to the preceding line.
_LINE_SPLIT_PATTERN = r"\n(?=[^\S\n]*+\S)"
_RESULT_COLUMNS = ("text", "n_lines_removed", "removed", "n_passage_lines")
# Passes 0 and 1 are the content-defined chunking passes.
_EXACT_PASS = 2
_CHUNK_KEY = ["doc", "first_line", "n_lines", "cut"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for grouping lines into chunks and deciding which chunks can be removed.

    The rolling hash covers ``window`` lines. Its boundaries are at least ``min_lines`` apart, and
    one is forced after ``max_lines``. A chunk shorter than ``min_lines`` is removed only if it has
    more than ``passage_words`` words, such as a paragraph on a single line. Exactly one copy of
    such a line is kept in the corpus. A run of lines above that word count is removed wherever a
    complete copy precedes it, regardless of chunk boundaries. Set ``passage_words`` to None to
    keep all short chunks and disable the removal of such runs.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.window < 2 or not 2 <= self.min_lines <= self.max_lines:
            raise ValueError("a window and a chunk each span at least two lines")


def remove_duplicate_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Remove chunks that have an earlier occurrence from each ``text`` and list them in ``removed``.

    Occurrences are ordered by document id, then by position in the document; a text hash breaks
    ties between different texts with the same id. Rows with the same id and text count as one
    document and get the same result. Blank lines are not counted or compared, and stay attached to
    the preceding line. ``removed`` lists each chunk's zero-based ``first_line`` and its ``n_lines``,
    which sum to ``n_lines_removed``; overlapping chunks are merged. ``n_passage_lines`` counts the
    lines removed only by the long-passage rule. Texts without duplicates, including null and empty
    texts, are unchanged.

    Null ids sort last, and texts may have any length. Empty input returns no rows, and other
    columns are dropped unless listed in ``carry``.
    """
    columns = get_passthrough_columns(carry, _RESULT_COLUMNS)
    keyed_docs = docs.select(
        document_key().alias("doc"), struct("text", *columns).alias("row")
    )
    chunks = _build_candidate_chunks(_hash_lines(keyed_docs, config), config)
    duplicates = chunks.join(
        _keep_first_occurrences(keyed_docs, chunks, config), _CHUNK_KEY, "anti"
    )

    joined = keyed_docs.join(
        _group_chunks_by_document(_merge_overlaps(duplicates, config)), "doc", "left"
    )
    removed = coalesce("chunks", array())

    def sum_removed(field: str) -> Column:
        return aggregate(
            removed, lit(0), lambda acc, chunk: acc + chunk[field].cast("int")
        )

    return joined.select(
        *(f"row.{name}" for name in columns),
        when(isnull("chunks"), col("row.text"))
        .otherwise(_apply_to_lines(_build_remaining_text))
        .alias("text"),
        sum_removed("n_lines").alias("n_lines_removed"),
        transform(removed, lambda chunk: chunk.dropFields("n_cut")).alias("removed"),
        (sum_removed("n_lines") - sum_removed("n_cut")).alias("n_passage_lines"),
    )


def drop_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks and drop any documents left blank as a result."""

    def deduplicate(df: DataFrame) -> DataFrame:
        cleaned = remove_duplicate_chunks(df, config, PACKED_COLUMNS)
        return cleaned.filter((size("removed") == 0) | col("text").rlike(r"\S"))

    return apply_preserving_columns(docs, deduplicate)


def split_into_chunks(
    lines: DataFrame, config: ChunkingConfig, passages_apart: bool = False
) -> DataFrame:
    """Group rows of ``doc``, ``line_no``, ``line_hash`` and ``is_passage`` into chunks.

    A gap in ``line_no`` always ends a chunk. With ``passages_apart``, each passage-length line gets
    its own chunk.
    """
    doc_window = Window.partitionBy("doc").orderBy("line_no")
    line_no = col("line_no")
    rolling_hash = col("rolling")
    radius = config.min_lines - 1

    def is_contiguous(offset: int) -> Column:
        return lag(line_no, offset).over(doc_window).eqNullSafe(line_no - offset)

    def rotate_lagged_hash(offset: int) -> Column:
        value = lag("line_hash", offset).over(doc_window)
        return shiftleft(value, offset).bitwiseOR(
            shiftrightunsigned(value, 64 - offset)
        )

    cyclic_hash = reduce(
        lambda a, b: a.bitwiseXOR(b), map(rotate_lagged_hash, range(config.window))
    )
    is_local_max = (
        (
            count(rolling_hash).over(doc_window.rowsBetween(-radius, radius))
            == 2 * radius + 1
        )
        & (rolling_hash > F.max(rolling_hash).over(doc_window.rowsBetween(-radius, -1)))
        & (rolling_hash > F.max(rolling_hash).over(doc_window.rowsBetween(1, radius)))
    )
    is_chunk_start = ~is_contiguous(1) | is_local_max
    if passages_apart:
        is_chunk_start |= col("is_passage") | lag("is_passage").over(doc_window)
    last_boundary = F.max("boundary").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    line = struct("line_no", *lines.drop("doc", "line_no").columns)
    return (
        lines.withColumn("rolling", when(is_contiguous(config.window - 1), cyclic_hash))
        .withColumn("boundary", when(is_chunk_start, line_no))
        .withColumn(
            "first_line", line_no - (line_no - last_boundary) % config.max_lines
        )
        .groupBy("doc", "first_line")
        .agg(sort_array(collect_list(line)).alias("lines"))
    )


def _build_candidate_chunks(lines: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Union the chunks from both chunking passes and the exact pass, with the pass number in ``cut``."""

    def select_line_ranges(chunks: DataFrame) -> DataFrame:
        return chunks.select("doc", "first_line", size("lines").alias("n_lines"))

    chunks = materialize(split_into_chunks(_find_duplicate_lines(lines), config))
    hashed = chunks.withColumn("chunk_hash", xxhash64("lines.line_hash"))
    first_occurrences = first_row_per_group(
        hashed, ["chunk_hash"], ["doc", "first_line"]
    )
    remaining_lines = materialize(first_occurrences.select("doc", inline("lines")))
    rechunked = split_into_chunks(
        _find_duplicate_lines(remaining_lines), config, passages_apart=True
    )
    chunks_by_pass = [
        select_line_ranges(chunks),
        materialize(select_line_ranges(rechunked)),
    ]
    if config.passage_words is not None:
        marked = _mark_retainable_lines(chunks, remaining_lines, config)
        chunks_by_pass.append(
            _find_duplicate_runs(
                materialize(_find_shortest_passages(marked, config.passage_words))
            )
        )
    numbered = (
        df.withColumn("cut", lit(pass_no)) for pass_no, df in enumerate(chunks_by_pass)
    )
    return reduce(lambda a, b: a.unionByName(b), numbered)


def _mark_retainable_lines(
    chunks: DataFrame, remaining_lines: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Explode ``chunks``, setting ``may_stay`` on lines in ``remaining_lines`` or in undersized chunks."""
    is_small = (size("lines") < config.min_lines) & ~array_contains(
        "lines.is_passage", True
    )
    lines = chunks.select("doc", is_small.alias("may_stay"), inline("lines"))
    remaining_flags = remaining_lines.select(
        "doc", "line_no", lit(True).alias("is_left")
    )
    joined = lines.join(remaining_flags, ["doc", "line_no"], "left")
    return joined.withColumn("may_stay", coalesce("is_left", "may_stay")).drop(
        "is_left"
    )


def _find_shortest_passages(lines: DataFrame, passage_words: int) -> DataFrame:
    """Find and hash the shortest runs of over ``passage_words`` words starting or ending at each line.

    A run has ``may_stay`` set if any of its lines does. The second pass handles single-line runs.
    """
    doc_window = Window.partitionBy("doc").orderBy("line_no")
    contiguous_window = Window.partitionBy("doc", "n_skipped")

    def summarize_run(frame: WindowSpec) -> Column:
        summary = struct(
            F.min("line_no").over(frame).alias("first_line"),
            count("*").over(frame).cast("int").alias("n_lines"),
            xxhash64(collect_list("line_hash").over(frame)).alias("run_hash"),
            F.max("may_stay").over(frame).alias("may_stay"),
        )
        return when(F.sum("n_words").over(frame) > passage_words, summary)

    forward_run = summarize_run(
        contiguous_window.orderBy("words_before").rangeBetween(0, passage_words)
    )
    backward_run = summarize_run(
        contiguous_window.orderBy("words_so_far").rangeBetween(-passage_words, 0)
    )
    return (
        lines.withColumn("n_skipped", col("line_no") - row_number().over(doc_window))
        .withColumn("words_so_far", F.sum("n_words").over(doc_window))
        .withColumn("words_before", col("words_so_far") - col("n_words"))
        .select("doc", array(forward_run, backward_run).alias("runs"))
        .select("doc", inline("runs"))
        .filter("n_lines > 1")
        .distinct()
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return ``may_stay`` runs fully preceded by a run with the same hash, plus the first occurrences.

    A first occurrence is included even if the chunking passes remove some of its lines, since its
    copies are still duplicates.
    """
    location = struct("doc", "first_line", "n_lines")
    groups = runs.groupBy("run_hash").agg(
        F.min(location).alias("first"),
        F.max(when(col("may_stay"), location)).alias("last"),
        count_if("may_stay").alias("n"),
    )
    duplicate_groups = materialize(
        groups.filter(col("last") > col("first")).drop("last")
    )
    joined = skew_join_by_size(
        runs.filter("may_stay"),
        duplicate_groups.drop("n"),
        ["run_hash"],
        duplicate_groups,
        ["doc", "first_line"],
    )
    first_end = col("first.first_line") + col("first.n_lines")
    duplicates = joined.filter(
        (col("doc") != col("first.doc")) | (col("first_line") >= first_end)
    )
    first_occurrences = duplicate_groups.select("first.*")
    return materialize(
        first_occurrences.unionByName(duplicates.select(*first_occurrences.columns))
    )


def _merge_overlaps(chunks: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Merge overlapping chunks and return the ``first_line`` and ``n_lines`` of each range.

    ``n_cut`` counts the lines covered by a content-defined chunk of at least ``min_lines`` lines.
    """
    doc_window = Window.partitionBy("doc").orderBy("first_line")
    first_line = col("first_line")
    end = col("first_line") + col("n_lines")
    prev_max_end = F.max(end).over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = coalesce(first_line >= prev_max_end, lit(True))
    covered_end = when(
        (col("cut") < _EXACT_PASS) & (col("n_lines") >= config.min_lines), end
    )
    prev_covered_end = F.max(covered_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = greatest(
        covered_end - greatest(first_line, prev_covered_end), lit(0)
    )
    return (
        chunks.withColumns(
            {
                "boundary": when(is_range_start, first_line),
                "end": end,
                "n_cut": n_newly_covered,
            }
        )
        .withColumn("first_line", F.max("boundary").over(doc_window))
        .groupBy("doc", "first_line")
        .agg(
            (F.max("end") - first_line).alias("n_lines"), F.sum("n_cut").alias("n_cut")
        )
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines in ``row.text``.

    The whole struct is referenced so that both joins need the same columns and can reuse one shuffle.
    """
    return once(
        col("row"), lambda row: once(split(row.text, _LINE_SPLIT_PATTERN), func)
    )


def _strip_trailing_blank_lines(line: Column) -> Column:
    """Return the line without its trailing blank lines."""
    return substring_index(line, "\n", 1)


def _is_passage(text: Column, config: ChunkingConfig) -> Column:
    """Check whether ``text`` has more than ``passage_words`` words."""
    if config.passage_words is None:
        return lit(False)
    return text.rlike(rf"\A\s*+(?:\S++\s++){{{config.passage_words}}}+\S")


def _hash_lines(keyed_docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the position, hash, word count and ``is_passage`` flag of each non-blank line."""

    def summarize_nonblank_line(line: Column) -> Column:
        n_words = regexp_count(line, lit(r"\S+")).alias("n_words")
        summary = struct(
            _line_hash(_strip_trailing_blank_lines(line)).alias("line_hash"), n_words
        )
        return when(line.rlike(r"\S"), summary)

    summaries = transform(
        split("row.text", _LINE_SPLIT_PATTERN), summarize_nonblank_line
    )
    hashed = materialize(keyed_docs.select("doc", summaries.alias("lines")).distinct())
    lines = hashed.select("doc", posexplode("lines").alias("line_no", "line")).dropna()
    passage_words = config.passage_words
    is_passage = (
        lit(False) if passage_words is None else col("line.n_words") > passage_words
    )
    return lines.select("doc", "line_no", "line.*", is_passage.alias("is_passage"))


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of ``lines`` whose hash occurs more than once."""
    counts = materialize(
        lines.groupBy("line_hash").agg(count("*").alias("n")).filter("n > 1")
    )
    return skew_join_by_size(
        lines, counts.drop("n"), ["line_hash"], counts, ["doc", "line_no"], "semi"
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(line)


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    sorted_chunks = sort_array(collect_list(struct(*chunks.drop("doc").columns)))
    return chunks.groupBy("doc").agg(sorted_chunks.alias("chunks"))


def _keep_first_occurrences(
    keyed_docs: DataFrame, chunks: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Return the chunks to keep. Partial aggregation deduplicates within each task before the shuffle."""

    def add_content(lines: Column) -> Column:
        def extract_content(chunk: Column) -> Column:
            line_numbers = sequence(
                chunk.first_line, chunk.first_line + chunk.n_lines - 1
            )
            return array_join(
                transform(
                    line_numbers, lambda i: _strip_trailing_blank_lines(lines[i])
                ),
                "\n",
            )

        return transform(
            "chunks", lambda chunk: chunk.withField("content", extract_content(chunk))
        )

    is_small = (col("n_lines") < config.min_lines) & ~_is_passage(
        col("content"), config
    )
    chunk_key = struct(*_CHUNK_KEY)
    return (
        keyed_docs.join(_group_chunks_by_document(chunks), "doc")
        .select("doc", inline(_apply_to_lines(add_content)))
        .groupBy("content", "cut", when(is_small, chunk_key).alias("on_its_own"))
        .agg(F.min(chunk_key).alias("first"))
        .select("first.*")
    )


def _build_remaining_text(lines: Column) -> Column:
    """Rebuild the text from ``lines``, excluding those covered by the row's ``chunks``."""
    removed_indices = transform(
        "chunks",
        lambda chunk: sequence(chunk.first_line, chunk.first_line + chunk.n_lines - 1),
    )
    remaining_indices = array_except(
        sequence(lit(0), size(lines) - 1), flatten(removed_indices)
    )
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
