"""Match tracker users to planner people when they cannot be linked by email.

Both sides are described by match keys: the full name, the name with one letter deleted, an initial with
another name part, each name part, and each project. A key has less weight the more people it matches, and a
user's keys are weighted by the share of their entries that they come from. Users already linked by email
provide the training data for the weight of each kind of key.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    nullif,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from hourloom.entries.lookups import is_valid_plan_id
from hourloom.functions.columns import (
    concat_matching_names,
    with_columns_evaluated_once,
)
from hourloom.functions.numbers import total
from hourloom.functions.text import unaccent
from hourloom.learning.features import words
from hourloom.learning.logistic import fit_logistic, with_probability
from hourloom.operators.dedupe import keep_first
from hourloom.operators.joins import lookup_join, union_by_name
from hourloom.operators.numbering import add_row_numbers
from hourloom.storage import materialize

MATCH_KEY_KINDS = ("name", "near_name", "short_name", "name_part", "project")

_MATCH_KEY_COLUMNS = ["kind", "clue"]
_FEATURE_COLUMNS = [
    f"{kind}_{metric}" for kind in MATCH_KEY_KINDS for metric in ("share", "rarity")
]
_REGULARIZATION = 0.5
# Up to this many equally frequent names get full weight. More than that suggests a shared account.
_MAX_NAMES_PER_USER = 3
# A key that matches more people is common, and is joined to groups of people. This affects performance, not results.
_RARE_KEY_MAX_PEOPLE = 64
# Salting spreads the users of one key pair across this many tasks.
_NUM_SALTS = 8


def _build_name_match_keys(df: DataFrame) -> DataFrame:
    """Explode each `name` into one row per match key (`kind`, `clue`), ignoring word order, case and accents."""
    parts = col("parts")
    full_name = array_join(parts, " ")

    def build_deletion_variants(part: Column) -> Column:
        def delete_char_at(position: Column) -> Column:
            edited_parts = array_append(
                array_remove(parts, part), overlay(part, lit(""), position, 1)
            )
            return array_join(sort_array(edited_parts), " ")

        return transform(sequence(lit(1), length(part) + 1), delete_char_at)

    def build_short_names(part: Column) -> Column:
        return transform(
            array_remove(parts, part),
            lambda other_part: concat(left(part, lit(1)), other_part),
        )

    username = array(regexp_replace(full_name, "[0-9]", ""))
    keys_by_kind = {
        "name": array(full_name),
        "near_name": flatten(transform(parts, build_deletion_variants)),
        "short_name": when(size(parts) == 1, username).otherwise(
            flatten(transform(parts, build_short_names))
        ),
        "name_part": parts,
    }
    key_map = create_map(
        *[
            item
            for kind, keys in keys_by_kind.items()
            for item in (lit(kind), array_distinct(keys))
        ]
    )
    return (
        with_columns_evaluated_once(df, parts=sort_array(words(unaccent("name"))))
        .select(*df.columns, explode(key_map).alias("kind", "clues"))
        .select(*df.drop("name").columns, "kind", explode("clues").alias("clue"))
        .filter(col("clue") != "")
    )


def _build_match_keys(names: DataFrame, projects: DataFrame) -> DataFrame:
    project_keys = projects.withColumns(
        {"kind": lit("project"), "clue": col("project").cast("string")}
    )
    return _build_name_match_keys(names).unionByName(project_keys.drop("project"))


def _compute_value_shares(activity: DataFrame, field: str) -> DataFrame:
    """Return each value of `field` per user, with its `share` of the user's entries where the field is not null."""
    value_counts = (
        activity.dropna(subset=field)
        .groupBy("user_id", field)
        .agg(F.sum("entries").alias("uses"))
    )
    user_totals = value_counts.groupBy("user_id").agg(F.sum("uses").alias("all_uses"))
    share = (col("uses") / col("all_uses")).cast("decimal(9, 8)")
    return lookup_join(value_counts, user_totals, "user_id", "inner").select(
        "user_id", field, share.alias("share")
    )


def _clue_pairs(match_keys: DataFrame, id_col: str) -> DataFrame:
    """Return a hash of each `pair` of match keys with the same `id_col` value."""
    left_df, right_df = (
        match_keys.select(id_col, xxhash64(*_MATCH_KEY_COLUMNS).alias(name))
        for name in ("one", "other")
    )
    pairs = left_df.join(right_df, id_col).filter(col("one") < col("other"))
    return pairs.select(id_col, xxhash64("one", "other").alias("pair"))


def _group_by_match_keys(person_keys: DataFrame) -> DataFrame:
    """Group people with identical keys. Return each `person_id`, the group's `first` member and `size`, and their `place` in it."""
    digest = array(
        *[bit_xor(xxhash64(lit(seed), *_MATCH_KEY_COLUMNS)) for seed in range(2)]
    ).cast("string")
    signatures = person_keys.groupBy("person_id").agg(digest.alias("clues"))
    groups = signatures.groupBy("clues").agg(
        F.min("person_id").alias("first"), count("*").alias("size")
    )
    members = lookup_join(signatures, groups, "clues").drop("clues")
    return materialize(
        add_row_numbers(members, ["person_id"], "place", within=["first"])
    )


def _split_by_fanout(
    match_keys: DataFrame, id_col: str, other_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the keys into those of narrow and wide entities. A wide entity has more key pairs than matches in `other_keys`."""
    match_keys = match_keys.select(id_col, *_MATCH_KEY_COLUMNS)
    key_counts = other_keys.groupBy(_MATCH_KEY_COLUMNS).agg(count("*").alias("holders"))
    is_wide = count("*") * (count("*") - 1) > 2 * F.sum("holders")
    wide_flags = (
        lookup_join(match_keys, key_counts, _MATCH_KEY_COLUMNS, "inner")
        .groupBy(id_col)
        .agg(is_wide.alias("wide"))
    )
    flagged_keys = materialize(lookup_join(match_keys, wide_flags, id_col, "inner"))
    return flagged_keys.filter(~col("wide")).drop("wide"), flagged_keys.filter(
        "wide"
    ).drop("wide")


def _find_pairs_sharing_two_keys(
    user_keys: DataFrame, group_keys: DataFrame
) -> DataFrame:
    """Return every `user_id` and group, identified by its `first` member, that share two or more match keys.

    Most are found by joining on key pairs. For an account that is on nearly every project, it is cheaper to join
    on single keys and count the matches, so the work per entity never exceeds the size of the other side.
    """
    narrow_users, wide_users = _split_by_fanout(user_keys, "user_id", group_keys)
    narrow_groups, wide_groups = _split_by_fanout(group_keys, "first", user_keys)
    user_pairs = _clue_pairs(narrow_users, "user_id").withColumn(
        "salt", pmod(F.hash("user_id"), lit(_NUM_SALTS))
    )
    group_pairs = _clue_pairs(narrow_groups, "first").withColumn(
        "salt", explode(lit(list(range(_NUM_SALTS))))
    )
    join_inputs = (group_keys, wide_users), (narrow_users, wide_groups)
    key_matches = union_by_name(
        lookup_join(left_df, wide_df, _MATCH_KEY_COLUMNS, "inner")
        for left_df, wide_df in join_inputs
    )
    wide_matches = (
        key_matches.groupBy("user_id", "first").count().filter(col("count") > 1)
    )
    return union_by_name(
        [user_pairs.join(group_pairs, ["pair", "salt"]), wide_matches]
    ).select("user_id", "first")


def _find_first_free_positions(keys_df: DataFrame, occupied_df: DataFrame) -> DataFrame:
    """For each of the distinct keys, return the lowest `place` not in `occupied_df`, and the total occupied `size` as `listed`.

    A gap can only start at 0 or right after an occupied position, so sums find it without collecting a key's positions.
    """
    key_cols = keys_df.columns
    position = col("place")
    gap_markers = [
        keys_df.withColumns({"place": lit(0).cast("bigint"), "opens": lit(1)}),
        occupied_df.select(
            *key_cols, (position + 1).alias("place"), lit(1).alias("opens")
        ),
        occupied_df.select(*key_cols, position, lit(-1).alias("opens"), "size"),
    ]
    position_totals = (
        union_by_name(gap_markers)
        .groupBy(*key_cols, position)
        .agg(F.sum("opens").alias("opens"), F.sum("size").alias("size"))
    )
    first_gap = F.min(when(col("opens") > 0, position))
    return position_totals.groupBy(key_cols).agg(
        first_gap.alias("place"), total("size").alias("listed")
    )


def _select_candidates(
    individual_candidates: DataFrame, matched_groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each user's individual candidates, plus the first of the remaining `people` in each matched group."""
    free_positions = _find_first_free_positions(
        matched_groups,
        individual_candidates.dropna(subset="first").withColumn("size", lit(1)),
    )
    representatives = lookup_join(
        free_positions, members, ["first", "place"], "inner"
    ).withColumn("people", col("size") - col("listed"))
    return union_by_name(
        [individual_candidates.withColumn("people", lit(1)), representatives]
    ).select("user_id", "first", "person_id", "people")


def _summarize_remaining_people(
    user_keys: DataFrame, group_keys: DataFrame, matched_keys: DataFrame
) -> DataFrame:
    """Per user and match key, count the matching `people` in groups absent from `matched_keys`, and return the first."""
    key_cols = ["user_id", *_MATCH_KEY_COLUMNS]
    remaining_count = (col("fits") - col("listed")).alias("people")
    free_positions = _find_first_free_positions(
        user_keys.select(key_cols), matched_keys
    )
    remaining_df = user_keys.join(free_positions, key_cols).select(
        *user_keys.columns, remaining_count, "place"
    )
    return lookup_join(
        remaining_df, group_keys, [*_MATCH_KEY_COLUMNS, "place"], "inner"
    ).withColumnRenamed("first", "person_id")


def _shared_clues(user_keys: DataFrame, person_keys: DataFrame) -> DataFrame:
    """Return each key shared by a user and a person, with the user's `share` and the number of people it matches (`fits`).

    Only people who share a rare key with the user are listed individually. The others have identical features if they
    have the same common keys, or share only the same single key; the first represents them, with their count in `people`.
    Rare keys are joined directly and common keys once per group, which avoids expanding each candidate into all their keys.
    """
    person_keys = materialize(person_keys.distinct())
    is_common = col("fits") > _RARE_KEY_MAX_PEOPLE
    key_counts = materialize(
        person_keys.groupBy(_MATCH_KEY_COLUMNS).agg(count("*").alias("fits"))
    )
    person_key_stats = lookup_join(person_keys, key_counts, _MATCH_KEY_COLUMNS, "inner")
    user_key_stats = materialize(
        lookup_join(user_keys, key_counts, _MATCH_KEY_COLUMNS, "inner")
    )

    members = _group_by_match_keys(person_key_stats.filter(is_common))
    representative_keys = person_key_stats.filter(is_common).join(
        members.filter(col("place") == 0), "person_id"
    )
    group_keys = materialize(
        add_row_numbers(
            representative_keys.select(*_MATCH_KEY_COLUMNS, "first", "size"),
            ["first"],
            "place",
            within=_MATCH_KEY_COLUMNS,
        )
    )
    rare_matches = lookup_join(
        user_key_stats.filter(~is_common),
        person_key_stats.filter(~is_common).drop("fits"),
        _MATCH_KEY_COLUMNS,
        "inner",
    )
    individual_candidates = materialize(
        lookup_join(
            rare_matches.select("user_id", "person_id").distinct(), members, "person_id"
        )
    )
    matched_groups = _find_pairs_sharing_two_keys(
        user_key_stats.filter(is_common), group_keys
    ).union(individual_candidates.select("user_id", "first").dropna())
    matched_groups = materialize(matched_groups.distinct())

    matched_keys = lookup_join(matched_groups, group_keys, "first", "inner").join(
        user_key_stats.filter(is_common), ["user_id", *_MATCH_KEY_COLUMNS]
    )
    matched_keys = materialize(matched_keys)
    join_cols = ["user_id", "first"]
    common_matches = (
        _select_candidates(individual_candidates, matched_groups, members)
        .join(matched_keys, join_cols)
        .drop("first", "size", "place")
    )
    return union_by_name(
        [
            rare_matches.withColumn("people", lit(1)),
            common_matches,
            _summarize_remaining_people(
                user_key_stats.filter(is_common), group_keys, matched_keys
            ),
        ]
    )


def _aggregate_match_features(shared_keys: DataFrame) -> DataFrame:
    """Per candidate and kind of key, compute the user's matching share, and that share divided by the number of people matched."""

    def aggregate_feature(kind: str, value: Column) -> Column:
        matches_kind = col("kind") == kind
        agg_expr = (
            total(value, matches_kind)
            if kind == "project"
            else F.max(when(matches_kind, value).otherwise(0))
        )
        return agg_expr.cast("double")

    share = when(col("kind") == "project", col("share")).otherwise(
        least(col("share") * _MAX_NAMES_PER_USER, lit(1))
    )
    metrics = {"share": share, "rarity": share / col("fits")}
    return shared_keys.groupBy("user_id", "person_id", "people").agg(
        *[
            aggregate_feature(kind, value).alias(f"{kind}_{name}")
            for kind in MATCH_KEY_KINDS
            for name, value in metrics.items()
        ]
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))


def _build_training_examples(candidate_features: DataFrame) -> DataFrame:
    """Label the candidates of linked users, and augment each with a copy that simulates a misspelled name.

    Users with a correct email usually have a correct name too, so they would provide no examples of near matches.
    """
    labeled_df = candidate_features.dropna(subset="plan_person_id").withColumn(
        "label", col("person_id") == col("plan_person_id")
    )
    masked_cols = ("name_share", "name_rarity", "short_name_share", "short_name_rarity")
    augmented_df = labeled_df.union(
        labeled_df.withColumns(dict.fromkeys(masked_cols, lit(0.0)))
    )
    return augmented_df.groupBy("label", *_FEATURE_COLUMNS).agg(
        F.sum("people").alias("people")
    )


def _select_best_matches(scored_df: DataFrame) -> DataFrame:
    """Return the most likely person for each user. Candidates with identical features split their probability evenly."""
    tie_groups = scored_df.groupBy("user_id", "probability", *_FEATURE_COLUMNS).agg(
        F.min("person_id").alias("person_id"), F.sum("people").alias("alike")
    )
    order_by = [
        desc("probability"),
        desc("project_share"),
        desc("name_share"),
        "person_id",
    ]
    return keep_first(tie_groups, ["user_id"], order_by).withColumn(
        "probability", col("probability") / col("alike")
    )


def _get_most_frequent_value(shares: DataFrame, field: str) -> DataFrame:
    return keep_first(shares, ["user_id"], [desc("share"), field]).drop("share")


def suggest_person_matches(
    linked_entries: DataFrame,
    people: DataFrame,
    assignments: DataFrame,
    min_probability: float,
) -> DataFrame:
    """Return one row per user with no linked entries, with the most likely planner person if one reaches `min_probability`."""
    activity = materialize(
        linked_entries.filter(col("user_id") != "")
        .withColumns(
            {"name": nullif("user_name", lit("")), "project": col("plan_project_id")}
        )
        .groupBy("user_id", "name", "project", "plan_person_id")
        .agg(count("*").alias("entries"))
    )
    full_name = concat_ws(" ", "firstName", "lastName")
    person_names = materialize(
        people.filter(is_valid_plan_id("id")).select(
            col("id").alias("person_id"), full_name.alias("name")
        )
    )
    person_projects = assignments.select(
        col("personId").alias("person_id"), col("projectId").alias("project")
    )
    valid_assignments = materialize(
        lookup_join(
            person_projects.filter(is_valid_plan_id("project")).distinct(),
            person_names,
            "person_id",
            "inner",
        )
    )

    name_shares = _compute_value_shares(activity, "name")
    known_links = _get_most_frequent_value(
        _compute_value_shares(activity, "plan_person_id"), "plan_person_id"
    )
    user_keys = _build_match_keys(
        name_shares, _compute_value_shares(activity, "project")
    )
    user_keys = materialize(
        user_keys.groupBy("user_id", *_MATCH_KEY_COLUMNS).agg(
            F.sum("share").alias("share")
        )
    )
    shared_keys = _shared_clues(
        user_keys, _build_match_keys(person_names, valid_assignments.drop("name"))
    )
    candidate_features = materialize(
        lookup_join(_aggregate_match_features(shared_keys), known_links, "user_id")
    )

    training_df = _with_features(_build_training_examples(candidate_features))
    model_df = fit_logistic(
        training_df,
        _REGULARIZATION,
        positive_weights=len(_FEATURE_COLUMNS),
        times="people",
    )
    scored_df = with_probability(
        _with_features(candidate_features.filter(col("plan_person_id").isNull())),
        model_df,
    )
    best_matches = _select_best_matches(scored_df).filter(
        col("probability") >= min_probability
    )

    user_totals = activity.groupBy("user_id").agg(
        F.sum("entries").alias("entries"), count("plan_person_id").alias("links")
    )
    matched_kinds = concat_matching_names(
        {kind: col(f"{kind}_share") > 0 for kind in MATCH_KEY_KINDS}
    )
    named_matches = lookup_join(
        best_matches, person_names.withColumnRenamed("name", "person_name"), "person_id"
    )
    return (
        user_totals.filter(col("links") == 0)
        .join(_get_most_frequent_value(name_shares, "name"), "user_id", "left")
        .join(named_matches, "user_id", "left")
        .select(
            "user_id",
            col("name").alias("user_name"),
            "entries",
            col("person_id").alias("plan_person_id"),
            "person_name",
            "probability",
            nullif(matched_kinds, lit("")).alias("evidence"),
        )
    )
