"""Removing boilerplate lines, including those with variable fields, by a log-template tree (Drain, He et al., 2017).

The tree has a fixed depth: a line's number of tokens, then its leading tokens, lead to a leaf. In a leaf, lines are
compared position by position, and the positions where they differ become variable fields::

    Posted by alice on 2026-06-01 in the forum     Posted by <*> on <#> in the forum
    Posted by bruno on 2026-06-17 in the forum

A log parser merges lines one after the other. Here a leaf's tokens are counted instead, so the templates do not depend
on any order, and a crowded leaf is spread over the cluster. Everything is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import let, record, expand_struct
from vetlake.llm.corpus import (
    digest,
    select_id_and_text,
    split_words,
    stored_steps,
    join_text_results,
)
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import materialise

NUMBER_PLACEHOLDER = "<#>"

# In a crowded leaf, unrelated lines share common words by chance. A real template's fixed tokens come together, so it
# accounts for at least this share of the lines that have them.
_COHERENCE = 0.25
# So many of a line's stray tokens lead the way to the templates worth trying. The trial itself checks every token.
_MAX_BRANCH_DEPTH = 4


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.6,
    keep_first: bool = False,
) -> DataFrame:
    """The rows of ``docs`` with all their columns, less the lines whose template occurs in ``min_texts`` texts.

    Lines end at line feeds, and tokens at ASCII white space. A token with a digit is a number field, unless the line
    has no plain word. Lines share a template if they agree in their number of tokens, their ``leading_tokens`` and at
    least ``similarity`` of the rest. With ``keep_first``, a template stays in the text that has the least ``doc_id``;
    ties go by the texts' digests, and null ids come last.

    A template with variable fields other than numbers must also match a quarter as many lines as its *backbone*: the
    number of lines in the leaf that each of the commonest ``similarity`` of its tokens is found in. Every line that has
    the fixed tokens counts, once per text, and goes with the template, however common the values in its fields are.

    Only ``text`` changes, and no row goes: a text that loses every line becomes empty. Null texts and blank lines stay
    as they are, and lines of any length take part. Copies and repeated rows count as one text, so being copied does not
    make a text boilerplate. An empty table gives an empty result.
    """
    rows = join_text_results(
        docs,
        _find_lines_to_drop(docs, min_texts, leading_tokens, similarity, keep_first),
    )
    return rows.select(
        F.col("row").withField("text", _build_cleaned_text()).alias("row")
    ).select("row.*")


def report_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.6,
    keep_first: bool = False,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_lines``, ``dropped_lines`` from 0, and ``text`` after ``drop_template_lines``."""
    dropped = _find_lines_to_drop(
        docs, min_texts, leading_tokens, similarity, keep_first
    )
    return join_text_results(select_id_and_text(docs), dropped).select(
        "row.doc_id",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce("dropped_lines", F.array()).alias("dropped_lines"),
        _build_cleaned_text().alias("text"),
    )


def _find_lines_to_drop(
    docs: DataFrame,
    min_texts: int,
    leading_tokens: int,
    similarity: float,
    keep_first: bool,
) -> DataFrame:
    """``(digest, dropped_lines)`` for each text that loses a line."""
    if min_texts < 2 or leading_tokens < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "min_texts must be at least 2, leading_tokens at least 1, and similarity in (0, 1]"
        )
    with stored_steps(docs.sparkSession) as store:
        lines = store(
            _get_lines_in_frequent_leaves(
                select_id_and_text(docs), leading_tokens, min_texts
            )
        )
        shapes = store(_aggregate_distinct_lines(lines))
        templates = store(
            _mine_templates(shapes, leading_tokens, similarity, min_texts)
        )
        outlined = store(_add_signatures(shapes, templates))
        matches = store(_matches(store(_deduplicate_signatures(outlined)), templates))
        recurring = _find_recurring_lines(lines, shapes, outlined, matches, min_texts)
        dropped = skew_aware_join(lines.drop("tokens"), recurring, ["shape"], "inner")
        if keep_first:
            dropped = dropped.filter("digest != first.digest")
        return materialise(
            dropped.groupBy("digest").agg(
                F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
            )
        )


def _mask_numbers(tokens: Column, line: Column) -> Column:
    """``tokens`` with their number fields. The patterns on the whole line only run if there is one."""
    masked = F.transform(
        tokens,
        lambda token: F.when(token.rlike("[0-9]"), NUMBER_PLACEHOLDER).otherwise(token),
    )
    has_fields = F.concat_ws("", tokens).rlike("[0-9]") & line.rlike(
        r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"
    )
    return F.when(has_fields, masked).otherwise(tokens)


def _get_lines_in_frequent_leaves(
    docs: DataFrame, leading_tokens: int, min_texts: int
) -> DataFrame:
    """The lines, once per distinct text, of the leaves that enough texts reach for a template to recur there."""
    line = F.col("line")

    def leaf_of(tokens: Column) -> Column:
        return F.when(
            F.size(tokens) > 0,
            F.xxhash64(
                F.size(tokens), _mask_numbers(F.slice(tokens, 1, leading_tokens), line)
            ),
        )

    lines = docs.select("*", digest()).select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(
        "*", expand_struct(record(leaf=let(split_words(line), leaf_of)))
    ).dropna(subset="leaf")
    visits = lines.select("leaf", F.xxhash64("digest")).distinct()
    crowded = visits.groupBy("leaf").count().filter(F.col("count") >= min_texts)
    distinct = (
        skew_aware_join(lines, crowded.hint("shuffle_hash"), ["leaf"], "left_semi")
        .groupBy("digest", "line_no", "leaf", "line")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    parsed = distinct.withColumn(
        "tokens", let(split_words(line), lambda tokens: _mask_numbers(tokens, line))
    ).drop("line")
    return parsed.withColumn("shape", digest(F.concat_ws(" ", "tokens")))


def _aggregate_distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line, with the number of texts that have it and the ``first`` of them."""
    first_use = F.expr(
        "min(struct(isnull(doc_id) AS no_id, doc_id, digest, line_no)) AS first"
    )
    counted = lines.groupBy("shape").agg(
        F.count_distinct("digest").alias("n_texts"), first_use
    )
    examples = counted.select("n_texts", "first", "first.digest", "first.line_no").join(
        lines, ["digest", "line_no"]
    )
    return examples.selectExpr(
        "shape",
        "leaf",
        "tokens",
        "n_texts",
        "first",
        "monotonically_increasing_id() AS number",
    )


def _explode_token_slots(shapes: DataFrame) -> DataFrame:
    """A row per token of each shape. A ``slot`` stands for that token at that position of the leaf."""
    slots = shapes.selectExpr("*", "posexplode(tokens) AS (position, token)")
    return slots.selectExpr(
        "number",
        "leaf",
        "position",
        "n_texts",
        "xxhash64(leaf, position, token) AS slot",
    )


def _template_key() -> Column:
    """Equal for the shapes of a leaf that have the same tokens at the same ``fixed`` positions."""
    tokens = F.transform(
        "fixed", lambda position: F.concat_ws(" ", position, F.get("tokens", position))
    )
    return digest(F.concat_ws("\n", "leaf", tokens))


def _mine_templates(
    shapes: DataFrame, leading_tokens: int, similarity: float, min_texts: int
) -> DataFrame:
    """The templates that have ``fields``: their ``fixed`` positions, ``slots`` (rarest last) and least ``backbone``.

    A token's *support* is the number of lines, each once per text, that have it at that position of the leaf, and a
    line's *backbone* is the support that ``similarity`` of its tokens reach. Tokens with far less than the backbone are
    variable fields, and the fixed ones that are left make a template.
    """
    slots = _explode_token_slots(shapes).filter(f"position >= {leading_tokens}")
    common = (
        slots.groupBy("slot")
        .agg(F.sum("n_texts").alias("support"))
        .filter(f"support >= {min_texts}")
    )
    supports = (
        skew_aware_join(slots.drop("n_texts"), common, ["slot"], "inner")
        .groupBy("number")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "position")), asc=False
            ).alias("supports")
        )
    )

    n_agreeing = F.ceil(
        F.round((F.size("tokens") - leading_tokens) * similarity, 9)
    ).cast("int")
    fixed_slots = F.transform(
        "by_support",
        lambda position: F.xxhash64("leaf", position, F.get("tokens", position)),
    )
    fields = F.array_except(
        F.sequence(F.lit(leading_tokens), F.size("tokens") - 1), "fixed"
    )
    return (
        supports.join(shapes, "number")
        .select(
            "*",
            expand_struct(record(backbone=F.get("supports.support", n_agreeing - 1))),
        )
        .dropna(subset="backbone")
        .select(
            "*",
            expand_struct(
                record(
                    by_support=F.expr(
                        "filter(supports, s -> 2 * s.support >= backbone).position"
                    )
                )
            ),
        )
        .filter(F.size("by_support") < F.size("tokens") - leading_tokens)
        .withColumn("fixed", F.sort_array("by_support"))
        .groupBy(
            _template_key().alias("template"),
            "leaf",
            "fixed",
            fields.alias("fields"),
            fixed_slots.alias("slots"),
        )
        .agg(F.min("backbone").alias("backbone"))
    )


def _add_signatures(shapes: DataFrame, templates: DataFrame) -> DataFrame:
    """The shapes of the leaves that have templates, each with its ``outline``.

    An outline stands for the ``usable`` tokens, which some template fixes. The others are *stray*, and their values
    decide nothing, so shapes with one outline match the same templates. ``strays`` has their positions, starting with
    those that the fewest templates have a field for.
    """
    slots = _explode_token_slots(
        skew_aware_join(
            shapes, templates.select("leaf").distinct(), ["leaf"], "left_semi"
        )
    )
    in_use = templates.selectExpr("explode(slots) AS slot", "true AS in_use").distinct()
    openings = (
        templates.selectExpr("leaf", "explode(fields) AS position")
        .groupBy("leaf", "position")
        .count()
    )
    strays = F.expr(
        "sort_array(collect_list(if(isnull(in_use) AND count > 0, (count, position), NULL))).position"
    )
    usable = F.expr("sort_array(collect_list(if(in_use, (position, slot), NULL)))")
    return (
        skew_aware_join(
            skew_aware_join(slots, in_use, ["slot"]), openings, ["leaf", "position"]
        )
        .groupBy("number")
        .agg(strays.alias("strays"), usable.alias("usable"))
        .join(shapes, "number")
        .withColumn("fixed", F.col("usable.position"))
        .withColumn("outline", _template_key())
        .drop("fixed")
    )


def _deduplicate_signatures(outlined: DataFrame) -> DataFrame:
    """Each outline once, with the ``tokens`` of one of its shapes."""
    examples = outlined.groupBy("outline").agg(F.min("number").alias("number"))
    return outlined.join(examples, "number", "left_semi").select(
        "outline", "leaf", "tokens", "usable", "strays"
    )


def _assign_branches(
    outlines: DataFrame, layouts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``branch`` of the tree that the stray positions of a leaf's outlines form.

    An outline lies on one branch. A layout follows each branch that runs within its ``fields``, so it meets few
    outlines besides those that it can match.
    """
    outlines, layouts = (
        side.withColumn("branch", F.col("leaf")) for side in (outlines, layouts)
    )
    for depth in range(_MAX_BRANCH_DEPTH):
        # An outline with no stray token left turns to -1, which is open to every layout.
        outlines = outlines.withColumn(
            "turn", F.coalesce(F.get("strays", depth), F.lit(-1))
        )
        forks = outlines.groupBy("branch").agg(
            F.sort_array(F.collect_set("turn")).alias("turns")
        )
        open_turns = F.expr("explode(array_intersect(turns, fields || array(-1)))")
        layouts = (
            skew_aware_join(layouts, forks, ["branch"], "inner")
            .withColumn("turn", open_turns)
            .drop("turns")
        )
        outlines, layouts = (
            side.withColumn("branch", F.xxhash64("branch", "turn"))
            for side in (outlines, layouts)
        )
    return outlines, layouts


def _matches(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Each template beside every outline that has its fixed tokens, whichever shape it was made from.

    An outline can only match if it has the template's rarest slot, and if its stray tokens lie in fields. Joining on
    that slot and on the branch keeps near copies from being tried against each other.
    """
    layouts = templates.selectExpr(
        "leaf", "element_at(slots, -1) AS slot", "fixed", "fields"
    ).distinct()
    placed, layouts = _assign_branches(outlines, layouts)

    # A template that fixes all of an outline's tokens has the same key. Only those that fix fewer are searched for.
    layouts = layouts.selectExpr("slot", "branch", "size(fixed) AS n_fixed", "fixed")
    offered = placed.selectExpr(
        "outline", "branch", "size(usable) AS n_usable", "explode(usable.slot) AS slot"
    )
    wider = (
        skew_aware_join(offered, layouts, ["slot", "branch"], "inner")
        .filter("n_fixed < n_usable")
        .select("outline", "fixed")
    )
    keyed = skew_aware_join(wider, outlines, ["outline"], "inner").select(
        "outline", expand_struct(record(template=_template_key()))
    )
    trials = keyed.union(outlines.selectExpr("outline", "outline AS template"))
    return skew_aware_join(
        trials, templates.select("template", "backbone"), ["template"], "inner"
    )


def _find_recurring_lines(
    lines: DataFrame,
    shapes: DataFrame,
    outlined: DataFrame,
    matches: DataFrame,
    min_texts: int,
) -> DataFrame:
    """The shapes that recur as they are or match a template that does, with the ``first`` text to have any of those."""
    frequent = F.col("n_texts") >= min_texts
    first = F.min("first").alias("first")
    members = outlined.select("shape", "outline")
    uses = (
        skew_aware_join(lines, members, ["shape"], "inner")
        .select("outline", "digest")
        .distinct()
    )
    totals = outlined.groupBy("outline").agg(F.sum("n_texts").alias("n_lines"), first)
    totals = totals.join(
        uses.groupBy("outline").agg(F.count("digest").alias("n_texts")), "outline"
    )
    counted = skew_aware_join(matches, totals, ["outline"], "inner")

    # One text can have several outlines of a template. Texts need telling apart only where no outline has enough alone.
    rare_uses = skew_aware_join(counted.filter(~frequent), uses, ["outline"], "inner")
    spread = rare_uses.groupBy("template").agg(
        (F.count_distinct("digest") >= min_texts).alias("together")
    )
    coherent = (
        counted.groupBy("template", "backbone")
        .agg(
            F.sum("n_lines").alias("n_lines"), F.bool_or(frequent).alias("alone"), first
        )
        .filter(F.col("n_lines") >= F.col("backbone") * _COHERENCE)
    )
    templates = (
        coherent.join(spread, "template", "left")
        .filter("alone OR together")
        .select("template", "first")
    )
    matching = (
        skew_aware_join(matches, templates, ["template"], "inner")
        .groupBy("outline")
        .agg(first)
    )
    instances = skew_aware_join(members, matching, ["outline"], "inner").select(
        "shape", "first"
    )
    return (
        shapes.filter(frequent)
        .select("shape", "first")
        .union(instances)
        .groupBy("shape")
        .agg(first)
    )


def _build_cleaned_text() -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines")
        return F.concat_ws("\n", F.transform(kept, lambda number: lines[number]))

    return F.when(F.isnull("dropped_lines"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), remaining)
    )
