"""Corpus-wide line deduplication, by exact match or edit distance, in pure Spark SQL.

Lines are shuffled as hashes. Exact duplicates are combined map-side before the shuffle, and text is fetched only for
lines that share a segment with another line. The edit-distance join is a semi join: it stops at a line's first match
and never produces pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.edit_join import (
    MAX_SUPPORTED_EDITS,
    passes_sketch_filter,
    projections,
    segment_keys,
    sketch,
    within_edit_distance,
)
from tillhouse.llm.frames import (
    let,
    row_hash,
    unique_column_name,
    materialize,
    with_struct_fields,
)
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import lookup_join

_DOCUMENT_KEY = ("doc_id", "row_hash")
_LINE_KEY = (*_DOCUMENT_KEY, "line_no")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_punctuation_chars: int = 10,
    chars_per_edit: int = 10,
    crowd: int = 4096,
) -> DataFrame:
    """Remove lines that duplicate an earlier line from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming ASCII whitespace. They are ordered by ``doc_id`` (nulls
    first), then by position; an earlier line counts as a match even if it is itself removed. Blank lines are always
    kept, as are punctuation-only lines shorter than ``min_punctuation_chars``, such as closing brackets.

    Lines match if they are equal, at any length, or within one edit per full ``chars_per_edit`` characters of the
    shorter line, up to ``max_edits``. A fixed threshold would treat unrelated short words as near-duplicates.

    Every input row is returned. Null text stays null and, like empty text, has no lines. Rows with the same id and text
    are treated as one document and keep the same lines; other rows that share an id are ordered by a hash of their text.

    ``crowd`` is the hot-key threshold and does not affect the result. Segments shared by more than ``crowd`` lines, as
    in templated text, are split further by ``edit_join.projections``.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}, not {max_edits}"
        )
    if chars_per_edit < 1:
        raise ValueError(f"chars_per_edit must be at least 1, not {chars_per_edit}")
    texts = docs.select("doc_id", row_hash().alias("row_hash"), "text")
    distinct_lines = materialize(
        _first_occurrences(texts, max_edits, min_punctuation_chars, chars_per_edit),
        "first-lines",
    )
    hits = materialize(_shared_segments(distinct_lines, crowd), "segment-hits")
    candidates = materialize(_with_line_text(hits, texts, max_edits), "suspect-lines")
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits, chars_per_edit)
    tagged_lines = distinct_lines.select(
        *_DOCUMENT_KEY, col("line_no").alias("first")
    ).unionByName(
        near_duplicates.select(*_DOCUMENT_KEY, col("line_no").alias("near")),
        allowMissingColumns=True,
    )
    hash_col = unique_column_name(docs, "row_hash")
    kept_col = unique_column_name(docs, "kept_lines")
    kept_line_nos = array_except(collect_list("first"), collect_set("near"))
    joined = lookup_join(
        docs.withColumn(hash_col, row_hash()),
        materialize(
            tagged_lines.groupBy(*_DOCUMENT_KEY).agg(kept_line_nos.alias(kept_col)),
            "kept-lines",
        ),
        {"doc_id": "doc_id", hash_col: "row_hash"},
        nulls_match=True,
    )
    return with_struct_fields(
        joined, _rebuild_text(coalesce(kept_col, array()), min_punctuation_chars)
    ).drop(hash_col, kept_col)


def has_content(text: Column) -> Column:
    """Check whether the text contains any character other than Unicode whitespace and punctuation."""
    return text.rlike(r"[^\s\p{Z}\p{P}\p{Punct}]")


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _trimmed(line: Column) -> Column:
    """Trim ASCII whitespace. ``btrim`` scans the whole line, so it only runs if either end may need trimming."""
    needs_trim = (F.ascii(line) <= 32) | (
        substring(line.cast("binary"), -1, 1) <= lit(b" ")
    )
    return when(needs_trim, btrim(line, lit(" \t\v\f\r"))).otherwise(line)


def _edit_threshold(length: Column, max_edits: int, chars_per_edit: int) -> Column:
    return least(floor(length / chars_per_edit).cast("int"), lit(max_edits))


def _dispatch_on_threshold(
    threshold: Column, max_edits: int, build_expr: Callable[[int], Column]
) -> Column:
    """Select the expression that ``build_expr`` returns for each row's edit threshold."""
    return coalesce(
        *(when(threshold == edits, build_expr(edits)) for edits in range(max_edits + 1))
    )


def _keys(line: Column, length: Column, max_edits: int, chars_per_edit: int) -> Column:
    """Return the segment keys for a line's own edit threshold, then for the other thresholds of similar-length lines."""

    def keys_for_threshold(threshold: Column) -> Column:
        return _dispatch_on_threshold(
            threshold, max_edits, lambda edits: segment_keys(line, length, edits)
        )

    length_deltas = sorted(range(-max_edits, max_edits + 1), key=abs)
    thresholds = array(
        *(
            _edit_threshold(length + delta, max_edits, chars_per_edit)
            for delta in length_deltas
        )
    )
    keys = flatten(
        array_compact(transform(array_distinct(thresholds), keys_for_threshold))
    )
    return when(length >= chars_per_edit, keys)


def _first_occurrences(
    texts: DataFrame, max_edits: int, min_punctuation_chars: int, chars_per_edit: int
) -> DataFrame:
    """Return the position of each distinct line's first occurrence, with its edit threshold and segment keys."""
    lines = texts.select(
        *_DOCUMENT_KEY,
        posexplode(transform(_split_lines(), _trimmed)).alias("line_no", "line"),
    )
    lines = with_struct_fields(lines, struct(F.length("line").alias("length")))
    lines = lines.filter(
        (col("length") >= min_punctuation_chars) | has_content(col("line"))
    )
    hashed = lines.select(
        *_LINE_KEY,
        xxhash64("line").alias("high"),
        xxhash64("length", "line").alias("low"),
        _edit_threshold(col("length"), max_edits, chars_per_edit).alias("allowance"),
        _keys(col("line"), col("length"), max_edits, chars_per_edit).alias("keys"),
    )
    return first_per_key(hashed, ["high", "low"], _LINE_KEY).drop("high", "low")


def _shared_segments(distinct_lines: DataFrame, crowd: int) -> DataFrame:
    """Return each document's candidate lines, with the segment keys they share with other lines."""
    entries = distinct_lines.select(
        *_LINE_KEY, "allowance", posexplode("keys").alias("number", "key")
    )
    entries = entries.select(
        *_LINE_KEY, "key", (col("number") <= col("allowance")).alias("indexed")
    )
    key_stats = entries.groupBy("key").agg(
        count("*").alias("lines"), bool_or("indexed").alias("any_indexed")
    )
    shared_keys = key_stats.filter("lines > 1 AND any_indexed").select(
        "key", (col("lines") > crowd).alias("crowded")
    )
    by_line = lookup_join(entries, shared_keys, ["key"], "inner").groupBy(*_LINE_KEY)
    hits = by_line.agg(collect_list(struct("key", "indexed", "crowded")).alias("hits"))
    return hits.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("line_no", "hits")).alias("wanted")
    )


def _with_line_text(hits: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each candidate line with its text and sketch, plus its projections if it has a hot segment key."""

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", _trimmed(lines[candidate.line_no])
            ),
        )

    candidates = lookup_join(texts, hits, _DOCUMENT_KEY, "inner", nulls_match=True)
    candidates = candidates.select(
        *_DOCUMENT_KEY, inline(let(_split_lines(), attach_text))
    )
    projection_keys = when(
        array_contains("hits.crowded", True), projections(col("line"), max_edits)
    )
    signature_cols = {"sketch": sketch(col("line")), "projections": projection_keys}
    return first_per_key(candidates, _LINE_KEY, ["line_no"]).withColumns(signature_cols)


def _build_blocking_entries(candidates: DataFrame) -> DataFrame:
    """Return one row per line and blocking key: its non-hot segment keys and any projections shared with another line."""
    lines = candidates.withColumn("place", struct(*_LINE_KEY))
    segment_entries = (
        lines.select("place", "line", "sketch", inline("hits"))
        .filter("NOT crowded")
        .drop("crowded")
    )
    hot_key_lines = lines.filter("projections IS NOT NULL")
    keys = hot_key_lines.select(*_LINE_KEY, explode("projections").alias("key"))
    shared_keys = lookup_join(
        keys, keys.groupBy("key").count().filter("count > 1"), ["key"], "semi"
    )
    projection_entries = lookup_join(
        shared_keys, hot_key_lines, _LINE_KEY, "inner", nulls_match=True
    ).withColumn("indexed", lit(True))
    return segment_entries.union(projection_entries.select(*segment_entries.columns))


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return the positions of lines within the edit threshold of an earlier line. Positions may appear more than once."""
    entries = _build_blocking_entries(candidates)
    index = entries.filter("indexed").toDF(
        *(f"index_{name}" for name in entries.columns)
    )
    passes_prefilter = passes_sketch_filter(
        col("sketch"), col("index_sketch"), max_edits
    ) & expr("index_place < place")
    threshold = _edit_threshold(
        least("sketch.size", "index_sketch.size"), max_edits, chars_per_edit
    )
    is_similar = _dispatch_on_threshold(
        threshold,
        max_edits,
        lambda edits: within_edit_distance(col("index_line"), col("line"), edits),
    )
    is_match = when(passes_prefilter, is_similar)
    return entries.join(index, expr("key = index_key") & is_match, "semi").select(
        "place.*"
    )


def _rebuild_text(kept_line_nos: Column, min_punctuation_chars: int) -> Column:
    def rebuild_from_lines(lines: Column) -> Column:
        def build_result(line_nos: Column) -> Column:
            num_removed = (size(lines) - size(line_nos)).cast("long")
            deduped_text = array_join(
                transform(line_nos, lambda line_no: lines[line_no]), "\n"
            )
            return struct(
                when(num_removed == 0, col("text"))
                .otherwise(deduped_text)
                .alias("text"),
                size(lines).cast("long").alias("n_lines"),
                num_removed.alias("n_removed"),
            )

        def line_no_if_exempt(line: Column, line_no: Column) -> Column:
            is_short = (
                F.length(substring(_trimmed(line), 1, min_punctuation_chars))
                < min_punctuation_chars
            )
            return when(is_short & ~has_content(line), line_no)

        return let(
            sort_array(
                concat(
                    kept_line_nos, array_compact(transform(lines, line_no_if_exempt))
                )
            ),
            build_result,
        )

    return let(_split_lines(), rebuild_from_lines)
