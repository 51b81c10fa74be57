"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within k edits can be made equal by deleting at most k characters from each (Bocek et al.,
2007). Each line emits the hashes of its deletion variants, and only lines that share a hash are compared.
Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    ltrim,
    monotonically_increasing_id,
    overlay,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from hourloom.functions.columns import with_columns_evaluated_once
from hourloom.llm.documents import document_key, with_annotations
from hourloom.llm.steps import checkpoint_step
from hourloom.operators.joins import lookup_join, union_by_name

_POSITION_FIELDS = ("id", "text_hash", "number")
_DIGEST_FIELDS = ("digest", "check")
_WHITESPACE = " \t\v\f\r"
# Lengths are rounded down to a multiple of twice this many bytes, so most lines have one prefix/suffix pair.
_AFFIX_STEP = 16
_MAX_CHARACTER_BYTES = 4
_MIN_BLOCK_WIDTH = 32


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_affixes(line: Column) -> Column:
    """Hash a line's prefix and suffix, each just under half its bytes. A single edit leaves one unchanged.

    If deleting a character could shorten the affixes, the shorter pair is hashed as well.
    """

    def affix_length(deleted_chars: int) -> Column:
        size = greatest(F.length(line) - deleted_chars * _MAX_CHARACTER_BYTES, lit(0))
        return floor(size / (2 * _AFFIX_STEP)).cast("int") * _AFFIX_STEP

    def hash_pair(size: Column) -> Column:
        return array(
            *[
                xxhash64(start, substring(line, start, size))
                for start in (lit(1), -size)
            ]
        )

    return when(
        affix_length(1) == affix_length(2), hash_pair(affix_length(1))
    ).otherwise(concat(hash_pair(affix_length(1)), hash_pair(affix_length(2))))


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position, a 128-bit digest and its affix hashes (`ends`)."""
    line = col("line")
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", "text")
        .select("id", "text_hash", posexplode(_split_lines()).alias("number", "line"))
        .filter(ltrim(line, lit(_WHITESPACE)) != "")
        .withColumn("line", line.cast("binary"))
        .select(
            *_POSITION_FIELDS,
            xxhash64(line).alias("digest"),
            xxhash64(F.length(line), line).alias("check"),
            _hash_affixes(line).alias("ends"),
        )
    )


def _find_lines_sharing_affix(occurrences: DataFrame) -> DataFrame:
    """Return the digests of lines that share a prefix or suffix hash with a different line."""
    affixes = occurrences.select(explode("ends").alias("end"), "digest")
    shared = (
        affixes.groupBy("end")
        .agg((F.min("digest") != F.max("digest")).alias("shared"))
        .filter("shared")
    )
    return lookup_join(affixes, shared, "end", "left_semi").select("digest").distinct()


def _read_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the `line` at each `place` and assign a `line_id`, which is unique once the rows are materialised."""
    key = struct("place.id", "place.text_hash").alias("key")
    positions_by_doc = positions.groupBy(key).agg(collect_list("place").alias("places"))
    annotated, annotation_col = with_annotations(
        docs.select("doc_id", "text"), positions_by_doc
    )
    split_docs = with_columns_evaluated_once(
        annotated.filter(col(annotation_col).isNotNull()), lines=_split_lines()
    )
    selected_lines = transform(
        f"{annotation_col}.places",
        lambda pos: struct(
            pos.alias("place"), col("lines")[pos["number"]].alias("line")
        ),
    )
    return split_docs.select(inline(selected_lines)).withColumn(
        "line_id", monotonically_increasing_id()
    )


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position + 1, lit(1))


def _block_width(length: Column) -> Column:
    return greatest(ceil(sqrt(length)).cast("int"), lit(_MIN_BLOCK_WIDTH))


def _split_into_blocks(text: Column, length: Column) -> Column:
    """Split the start of `text` into blocks, using the block count and width for a string of `length`."""
    width = _block_width(length)
    blocks = regexp_extract_all(text, format_string("(?s).{0,%d}", width), 0)
    return F.slice(blocks, 1, floor(length / width).cast("int") + 1)


def _hash_blocks_with_index(blocks: Column | str) -> Column:
    return transform(blocks, lambda block, index: xxhash64(index, block))


def _block_hashes() -> Column:
    return _hash_blocks_with_index(_split_into_blocks(col("line"), col("length")))


def _xor_hashes(hashes: Column) -> Column:
    return aggregate(
        hashes, lit(0).cast("bigint"), lambda acc, value: acc.bitwiseXOR(value)
    )


def _build_deletion_blocks(texts: DataFrame) -> DataFrame:
    """Return one row per block in which another character can be deleted before the text's `limit`.

    A text's hash is the XOR of its block hashes. A deletion leaves earlier blocks unchanged and shifts
    later ones by one character. The surrounding blocks (`others`) are therefore hashed once per block, and
    only the edited block (`piece`) is rehashed per deletion, which avoids quadratic time on long lines.
    """
    length, width = col("length"), col("width")
    split_texts = with_columns_evaluated_once(
        texts.filter(col("limit") > 0),
        width=_block_width(length - 1),
        in_place=_split_into_blocks(col("line"), length - 1),
        shifted=_split_into_blocks(substr("line", lit(2)), length - 1),
    )
    hashed = with_columns_evaluated_once(
        split_texts,
        before=_hash_blocks_with_index("in_place"),
        after=_hash_blocks_with_index("shifted"),
    )

    def build_block(n: Column) -> Column:
        context_hash = _xor_hashes(
            concat(F.slice("before", 1, n), F.slice("after", n + 2, F.size("after")))
        )
        block_text = concat(left(col("in_place")[n], lit(1)), col("shifted")[n])
        return struct(
            n.alias("block"), context_hash.alias("others"), block_text.alias("piece")
        )

    blocks = transform(
        sequence(lit(0), floor((col("limit") - 1) / width).cast("int")), build_block
    )
    return hashed.select("line_id", "cuts", "limit", width, inline(blocks))


def _filter_candidate_blocks(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep blocks whose surrounding blocks match another line. Only these can contain a single edit."""
    hashed = with_columns_evaluated_once(texts, hashes=_block_hashes())
    line_hashes = hashed.select(
        "line_id", "hashes", _xor_hashes(col("hashes")).alias("all")
    )
    unedited = line_hashes.select(
        "line_id", explode(transform("hashes", lambda h: h.bitwiseXOR(col("all"))))
    )
    by_context = blocks.select("line_id", "others").union(unedited).groupBy("others")
    shared = by_context.agg(
        (F.min("line_id") != F.max("line_id")).alias("shared")
    ).filter("shared")
    # Force a sort-merge join: Spark's size estimates ignore `explode` and could wrongly trigger a broadcast.
    return lookup_join(blocks, shared.hint("merge"), "others", "left_semi")


def _hash_deletions(blocks: DataFrame) -> DataFrame:
    start = col("block") * col("width")
    offset = col("offset")
    offsets = sequence(lit(0), least("width", col("limit") - start) - 1)
    return blocks.withColumn("offset", explode(offsets)).select(
        "line_id",
        col("others")
        .bitwiseXOR(xxhash64("block", _delete_char(col("piece"), offset)))
        .alias("variant"),
        col("cuts").bitwiseXOR(start + offset + 1).alias("cuts"),
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """For each `line_id`, hash every `variant` of its `line` with up to `max_edits` characters deleted.

    `cuts` identifies the deleted positions. Deletions are applied right to left, so each set is generated once.
    """
    length = F.length("line")
    no_deletions = lit(0).cast("bigint")
    levels = [
        lines.select(
            "line_id",
            "line",
            length.alias("length"),
            length.alias("limit"),
            no_deletions.alias("cuts"),
        )
    ]
    for _ in range(max_edits - 1):
        delete_pos = col("cut")
        expanded = (
            levels[-1]
            .filter(col("limit") > 0)
            .withColumn("cut", explode(sequence(lit(0), col("limit") - 1)))
        )
        updates = {
            "line": _delete_char(col("line"), delete_pos),
            "length": col("length") - 1,
            "limit": delete_pos,
        }
        levels.append(
            expanded.withColumns(updates | {"cuts": xxhash64("cuts", delete_pos)}).drop(
                "cut"
            )
        )
    line_hash = _xor_hashes(_block_hashes()).alias("variant")
    blocks = _build_deletion_blocks(levels[-1])
    if max_edits == 1:
        blocks = _filter_candidate_blocks(checkpoint_step(blocks), levels[0])
    return union_by_name(
        [
            *(level.select("line_id", line_hash, "cuts") for level in levels),
            _hash_deletions(blocks),
        ]
    )


def _common_affix_length(
    affix_fn: Callable[[str, Column], Column], max_length: Column
) -> Column:
    """Binary search for the common prefix or suffix length of `line` and `model`, up to `max_length`."""

    def extend(matched: Column, step: Column) -> Column:
        size = matched + step
        return when(
            (size <= max_length) & (affix_fn("line", size) == affix_fn("model", size)),
            size,
        ).otherwise(matched)

    return aggregate(lit([1 << bit for bit in range(30, -1, -1)]), lit(0), extend)


def _filter_by_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs whose `line` and `model` have a Levenshtein distance of at most `max_edits`.

    Spark's `levenshtein` takes quadratic time even with a threshold, so the common prefix and suffix are
    stripped first. For a single edit, at most one character remains.
    """
    min_length = least(F.length("line"), F.length("model"))
    with_lengths = with_columns_evaluated_once(pairs, shorter=min_length)
    with_lengths = with_columns_evaluated_once(
        with_lengths, head=_common_affix_length(left, col("shorter"))
    )
    with_lengths = with_columns_evaluated_once(
        with_lengths, tail=_common_affix_length(right, col("shorter") - col("head"))
    )
    sizes = {
        name: F.length(name) - col("head") - col("tail") for name in ("line", "model")
    }
    stripped = [substring(name, col("head") + 1, size) for name, size in sizes.items()]
    is_candidate = (greatest(*sizes.values()) <= 1) | (max_edits > 1)
    return with_lengths.filter(is_candidate & (levenshtein(*stripped, max_edits) >= 0))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the `place` of each one within `max_edits` of an earlier line.

    Lines that produce a variant by deleting the same positions differ only in those characters, so a line
    that matches one of them through that variant matches all of them. The earliest represents the group,
    which avoids comparing all pairs. The number of distinct lines per variant is bounded by the variant's
    length, regardless of corpus size.
    """
    variant_window = Window.partitionBy("variant")
    is_shared = F.min("line_id").over(variant_window) != F.max("line_id").over(
        variant_window
    )
    shared = (
        _generate_deletion_variants(lines, max_edits)
        .withColumn("shared", is_shared)
        .filter("shared")
        .drop("shared")
    )
    shared = checkpoint_step(shared.join(lines.select("line_id", "place"), "line_id"))

    earliest = shared.groupBy("variant", "cuts").agg(
        F.min(struct("place", "line_id")).alias("model")
    )
    pairs = (
        shared.drop("cuts")
        .distinct()
        .join(earliest.drop("cuts").distinct(), "variant")
        .filter(col("model.place") < col("place"))
        .select("line_id", col("model.line_id").alias("model_id"))
        .distinct()
    )
    reference_lines = lines.select(
        col("line_id").alias("model_id"), col("line").alias("model")
    )
    candidates = pairs.join(lines, "line_id").join(reference_lines, "model_id")
    return _filter_by_edit_distance(candidates, max_edits).select("place").distinct()


def _find_lines_to_remove(docs: DataFrame, max_edits: int) -> DataFrame:
    """For each affected document `key`, return the line `numbers` to remove and the near-duplicate count (`near`)."""
    occurrences = checkpoint_step(_extract_line_occurrences(docs))
    position = struct(*_POSITION_FIELDS)
    distinct = checkpoint_step(
        occurrences.groupBy(*_DIGEST_FIELDS).agg(
            F.min(position).alias("place"), count("*").alias("uses")
        )
    )
    exact_duplicates = occurrences.join(
        distinct.filter(col("uses") > 1), list(_DIGEST_FIELDS)
    ).filter(position > col("place"))
    to_remove = exact_duplicates.select(*_POSITION_FIELDS, lit(False).alias("near"))
    if max_edits:
        candidates = (
            distinct.join(_find_lines_sharing_affix(occurrences), "digest", "left_semi")
            if max_edits == 1
            else distinct
        )
        near_duplicates = _find_near_duplicates(
            checkpoint_step(_read_lines(docs, candidates)), max_edits
        )
        to_remove = to_remove.unionByName(
            near_duplicates.select("place.*", lit(True).alias("near"))
        )
    return to_remove.groupBy(struct("id", "text_hash").alias("key")).agg(
        collect_set("number").alias("numbers"), count_if("near").alias("near")
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, report: str = "lines"
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, returning one row per document with all its columns.

    A line is removed if any earlier line in the corpus, kept or not, is within `max_edits` character
    insertions, deletions and substitutions. Lines are ordered by document and then by line number; null
    ids sort last, and ties on id are broken by text hash. A line has on the order of length ** `max_edits`
    variants. With the default of 1, variants that cannot match are pruned: those of lines that share
    neither half with another line, and those of blocks whose surrounding blocks match no other line.

    `report` names an output struct column with `n_exact_removed` and `n_near_removed`. It replaces any
    existing column of that name.

    Blank lines and null or empty texts are preserved. A text may have all its lines removed. Lines and texts
    are compared without truncation. Duplicate rows count as one document. Empty input returns no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    annotated, annotation_col = with_annotations(
        docs, checkpoint_step(_find_lines_to_remove(docs, max_edits))
    )
    removed_indices = col(annotation_col)["numbers"]
    near_count = coalesce(col(annotation_col)["near"], lit(0))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    text = when(removed_indices.isNull(), col("text")).otherwise(
        transform(array(_split_lines()), rebuild_text)[0]
    )
    exact_count = coalesce(array_size(removed_indices), lit(0)) - near_count
    stats = struct(
        exact_count.alias("n_exact_removed"), near_count.alias("n_near_removed")
    )
    return annotated.withColumns({"text": text, report: stats}).drop(annotation_col)
