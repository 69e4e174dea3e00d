"""Remove boilerplate lines whose template recurs across documents: footers, notices, log output.

Lines are parsed with the fixed-depth tree of He et al., "Drain: An Online Log Parsing Approach with
Fixed Depth Tree" (2017), expressed as aggregations so that results are independent of row order:

1. Tokens containing a digit, `@` or `://` are masked as variables up front.
2. Each line is routed to a leaf of the tree by its token count and leading tokens.
3. A core is a subset of a line's tokens, large enough that all lines containing it are similar.
   A line recurs if enough texts contain one of its cores, however frequent its other tokens are.
4. Each recurring line is assigned to its most frequent core. A position is constant if all of that
   core's lines have the same token there; other positions become `<*>` in the template.

Most lines fall in a leaf with too few documents and are pruned before any per-token processing.
Passages (long lines or runs of lines) are matched exactly by hash, regardless of leaf, and count as
duplicates once they appear in two texts.
Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.llm.columns import document_key, pack_rows, unpack_rows, bind_once, words
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import compute_once
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys
from peerbench.scratch import release, materialize

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and detecting recurring templates."""

    # Number of tree levels below the token count level.
    leading_tokens: int = 2
    # Minimum fraction of a line's unmasked tokens that its template must keep. Below this, the line
    # is treated as prose that only shares a prefix with other lines, and is not generalised.
    similarity: float = 0.7
    # Minimum document frequency for a template to count as recurring.
    min_documents: int = 5
    # A line or run of lines with more tokens is a passage, which needs only two texts to recur.
    max_short_tokens: int = 50


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_tokens: int | None = None,
) -> DataFrame:
    """Remove recurring lines from each row, adding `n_lines` (before removal) and `n_dropped`.

    Lines are split on LF and compared in full, regardless of length. Short lines with a recurring
    template are removed from every document; long ones keep only their first occurrence. A passage
    (a long line or run of lines) shared by two texts is kept only in the first text by id. All
    other lines are unchanged, including blank lines, which do not interrupt a run. Documents with
    identical text count once, so exact duplicates do not cause each other's lines to be removed.

    Near duplicates numerous enough to make templates recur do all lose their short lines, unless
    `passage_tokens` is set. In that case, a document keeps its first occurrences of templates (by
    id and line number) if they total at least that many tokens. This keeps one copy of a reprinted
    article while still removing a footer from every page.

    Null text stays null and has zero lines; text with all lines removed becomes empty. Duplicate
    rows and rows with a null id are preserved, and empty input gives empty output. Other columns
    pass through, except existing `n_lines` and `n_dropped` columns, which are overwritten.
    """
    lines = _route_lines_to_leaves(docs, rules, id_column, text_column)
    hashed_lines = materialize(lines.withColumn("line", F.xxhash64("line")))
    recurring_lines = _find_recurring_lines(lines, hashed_lines, rules)
    lines_to_drop = (
        recurring_lines.select("key", "line_number")
        .unionByName(_find_repeated_passages(hashed_lines, rules))
        .groupBy("key")
        .agg(F.collect_set("line_number").alias("dropped"))
        .join(
            _find_first_passages(recurring_lines, rules, passage_tokens), "key", "left"
        )
        .select(
            "key",
            F.coalesce(F.array_except("dropped", "spared"), "dropped").alias("dropped"),
        )
    )
    release(hashed_lines)
    text = F.col("row")[text_column]
    annotated_docs = lookup(
        pack_rows(docs, key=document_key(id_column, text_column)),
        lines_to_drop,
        ["key"],
    )

    def join_retained_lines(line_array: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: line_array[index]), "\n"
        )

    cleaned_text = bind_once(F.split(text, "\n"), join_retained_lines)
    return unpack_rows(
        annotated_docs,
        {
            text_column: F.when(F.isnull("dropped"), text).otherwise(cleaned_text),
            "n_lines": F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0)),
            "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)),
        },
    )


def find_recurring_templates(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each `template` `drop_recurring_lines` would remove, with `n_texts` and `n_lines`."""
    return (
        find_recurring_lines(docs, rules, id_column, text_column)
        .groupBy("template")
        .agg(
            F.count_distinct("key.content").alias("n_texts"),
            F.count("*").alias("n_lines"),
        )
    )


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules, id_column: str, text_column: str
) -> DataFrame:
    """Return the document `key`, zero-based `line_number` and `template` of each recurring line.

    `is_first` is true if no earlier line, by id and line number, shares a recurring core with it.
    """
    lines = _route_lines_to_leaves(docs, rules, id_column, text_column)
    return _find_recurring_lines(lines, lines, rules)


def _find_recurring_lines(
    lines: DataFrame, line_metadata: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Find recurring `lines`, reading `line_metadata` (same rows) where tokens are not needed."""
    frequent_leaves = checkpoint_lookup(
        _filter_by_document_frequency(line_metadata, "leaf", rules)
    )
    # A shape is a line with its obvious variables masked. Each shape is generalised only once.
    candidates = materialize(
        lookup(lines, frequent_leaves, ["leaf"], "left_semi", HotKeys(line_metadata))
        .select(
            "key",
            "line_number",
            "leaf",
            _masked_shape(F.split("line", " ")).alias("shape"),
        )
        .withColumn("shape_id", F.xxhash64("shape"))
    )
    shapes = materialize(
        candidates.groupBy("shape_id", "leaf", "shape").agg(
            F.count_distinct("key.content").alias("n_texts")
        )
    )
    occurrences = candidates.select("key", "line_number", "shape_id")
    cores = materialize(
        _generate_candidate_cores(shapes, rules).join(
            _summarize_shape_occurrences(occurrences, rules), "shape_id"
        )
    )
    templates = _derive_templates(
        materialize(shapes.join(_select_most_frequent_core(cores, rules), "shape_id"))
    )
    matched_lines = lookup(
        occurrences, templates, ["shape_id"], "inner", HotKeys(occurrences)
    )
    is_first = (F.struct("key", "line_number") == F.col("first")).alias("is_first")
    return materialize(matched_lines.select("key", "line_number", "template", is_first))


def _find_repeated_passages(hashed_lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the `key` and `line_number` of lines in passages duplicated from an earlier text.

    A shared passage of any length is covered by the shortest passages that start or end at one of
    its lines, so only those are compared: at most two per line.
    """
    max_tokens = rules.max_short_tokens
    doc_window = Window.partitionBy("key")
    forward_window = doc_window.orderBy("start").rangeBetween(0, max_tokens)
    backward_window = doc_window.orderBy("end").rangeBetween(-max_tokens, 0)

    def hash_passage(span: Column) -> Column:
        is_long = F.array_max(span["end"]) - span[0]["start"] > max_tokens
        digest = F.xxhash64(span["line"]).alias("passage")
        return F.when(is_long, F.struct(digest, span["line_number"].alias("lines")))

    line_struct = F.struct("line_number", "line", "start", "end")
    candidate_passages = F.array(
        hash_passage(F.col("onwards")), hash_passage(F.col("backwards"))
    )
    passages = materialize(
        hashed_lines.select("key", "line_number", "line", "n_tokens")
        .distinct()
        .withColumn("end", F.sum("n_tokens").over(doc_window.orderBy("line_number")))
        .withColumn("start", F.col("end") - F.col("n_tokens"))
        .withColumn("onwards", F.collect_list(line_struct).over(forward_window))
        .withColumn("backwards", F.collect_list(line_struct).over(backward_window))
        .select("key", F.inline(F.array_distinct(F.array_compact(candidate_passages))))
    )
    passage_sources = (
        passages.groupBy("passage")
        .agg(
            F.min("key")["content"].alias("source"),
            (F.min("key.content") != F.max("key.content")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    return (
        lookup(passages, passage_sources, ["passage"], "inner", HotKeys(passages))
        .filter(F.col("key.content") != F.col("source"))
        .select("key", F.explode("lines").alias("line_number"))
    )


def _find_first_passages(
    recurring_lines: DataFrame, rules: TemplateRules, passage_tokens: int | None
) -> DataFrame:
    """Return `spared`, the line numbers to keep, per document `key` with a first occurrence."""
    n_tokens = F.size(F.split("template", " "))
    line_number = F.col("line_number")
    lines_to_keep = F.collect_list(
        F.when(n_tokens > rules.max_short_tokens, line_number)
    )
    if passage_tokens is not None:
        lines_to_keep = F.when(
            F.sum(n_tokens) >= passage_tokens, F.collect_list(line_number)
        ).otherwise(lines_to_keep)
    return (
        recurring_lines.filter("is_first")
        .distinct()
        .groupBy("key")
        .agg(lines_to_keep.alias("spared"))
    )


def _route_lines_to_leaves(
    docs: DataFrame, rules: TemplateRules, id_column: str, text_column: str
) -> DataFrame:
    """Return each non-blank line, whitespace-normalised, with its `n_tokens` and `leaf`.

    This scans the whole corpus, so it counts spaces instead of tokenising lines, and applies the
    regular expression only to the few lines with irregular whitespace.
    """
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("key"),
        F.col(text_column).alias("text"),
    )
    lines = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    line = F.col("line")
    has_irregular_whitespace = F.greatest(
        *map(line.contains, ("  ", "\t", "\v", "\f", "\r"))
    )
    cleaned_line = F.trim(
        F.when(has_irregular_whitespace, F.array_join(words(line), " ")).otherwise(line)
    )

    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    masked_prefix = F.transform(
        F.split(F.substring_index(line, " ", rules.leading_tokens), " "),
        _mask_variable_token,
    )
    non_blank_lines = compute_once(lines, line=cleaned_line).filter(line != "")
    lines_with_counts = compute_once(non_blank_lines, n_tokens=n_spaces + 1)
    return compute_once(lines_with_counts, leaf=F.xxhash64("n_tokens", masked_prefix))


def _mask_variable_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _masked_shape(tokens: Column) -> Column:
    """Mask variables and rejoin the tokens. All-variable lines, like table rows, stay unmasked."""

    def unmask_if_all_wildcards(masked: Column) -> Column:
        return F.when(
            F.exists(masked, lambda token: token != WILDCARD), masked
        ).otherwise(tokens)

    return F.array_join(
        bind_once(F.transform(tokens, _mask_variable_token), unmask_if_all_wildcards),
        " ",
    )


def _filter_by_document_frequency(
    lines: DataFrame, group_column: str, rules: TemplateRules
) -> DataFrame:
    counts = lines.groupBy(group_column).agg(
        F.count_distinct("key.content").alias("n_texts")
    )
    return counts.filter(F.col("n_texts") >= rules.min_documents).select(group_column)


def _generate_candidate_cores(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the hashed `cores` of each shape that has enough frequent tokens to recur.

    Enumerating all token subsets would take exponential time. However, variable values occur in
    fewer of a template's lines than its constants do, so ranking by frequency separates them. A
    core is either all frequent tokens or all but one contiguous slice of that ranking. Any slice
    can be excluded, not just the rarest, because a rare template can share its values with a
    frequent one in the same leaf.
    """
    tokens = F.split("shape", " ")
    min_core_size = F.ceil(
        F.round(F.size(F.array_remove(tokens, WILDCARD)) * rules.similarity, 9)
    )
    shape_tokens = (
        compute_once(shapes, needed=min_core_size.cast("int"))
        .select(
            "shape_id",
            "leaf",
            "n_texts",
            "needed",
            F.posexplode(tokens).alias("at", "token"),
        )
        .filter(F.col("token") != WILDCARD)
        .withColumn("field", F.xxhash64("leaf", "at", "token"))
    )
    frequent_tokens = count_rows(
        shape_tokens, "field", name="n_lines", weight="n_texts"
    ).filter(F.col("n_lines") >= rules.min_documents)
    # A token set hashes to the XOR of its members, so two prefix XORs suffice to exclude a slice.
    frequency_window = Window.partitionBy("shape_id").orderBy("n_lines", "at")
    ranked_tokens = F.sort_array(F.collect_list(F.struct("n_lines", "at", "so_far")))
    eligible_shapes = (
        lookup(shape_tokens, frequent_tokens, ["field"], "inner", HotKeys(shape_tokens))
        .withColumn("so_far", F.bit_xor("field").over(frequency_window))
        .groupBy("shape_id", "needed")
        .agg(
            F.array_prepend(ranked_tokens["so_far"], F.lit(0).cast("long")).alias(
                "running"
            )
        )
        .withColumn("spare", F.size("running") - 1 - F.col("needed"))
        .filter(F.col("spare") >= 0)
    )
    prefix_xors = F.col("running")
    full_hash = F.element_at("running", -1)
    subset_hashes = F.transform(
        F.sequence(F.lit(0), "needed"),
        lambda start: full_hash.bitwiseXOR(prefix_xors[start]).bitwiseXOR(
            prefix_xors[start + F.col("spare")]
        ),
    )
    return eligible_shapes.select(
        "shape_id", F.array_union(subset_hashes, F.array(full_hash)).alias("cores")
    )


def _summarize_shape_occurrences(
    occurrences: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each shape's `first` occurrence and enough of its texts to test recurrence exactly."""
    shape_window = Window.partitionBy("shape_id").orderBy("first")
    return (
        occurrences.groupBy("shape_id", F.col("key.content").alias("content"))
        .agg(F.min(F.struct("key", "line_number")).alias("first"))
        .withColumn("number", F.row_number().over(shape_window))
        .filter(F.col("number") <= rules.min_documents)
        .groupBy("shape_id")
        .agg(F.collect_list("content").alias("holders"), F.min("first").alias("first"))
    )


def _select_most_frequent_core(cores: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the most frequent `core` and `first` occurrence among each shape's recurring cores."""
    shape_cores = cores.select(
        "shape_id", "holders", "first", F.explode("cores").alias("core")
    )
    recurring_cores = (
        shape_cores.select("core", "first", F.explode("holders").alias("content"))
        .groupBy("core")
        .agg(
            F.count_distinct("content").alias("n_texts"), F.min("first").alias("first")
        )
        .filter(F.col("n_texts") >= rules.min_documents)
    )
    return (
        lookup(
            shape_cores.select("shape_id", "core"),
            recurring_cores,
            ["core"],
            "inner",
            HotKeys(shape_cores),
        )
        .groupBy("shape_id")
        .agg(
            F.max(F.struct("n_texts", "core"))["core"].alias("core"),
            F.min("first").alias("first"),
        )
    )


def _derive_templates(shapes: DataFrame) -> DataFrame:
    """Build each shape's `template` from the tokens common to all shapes with the same `core`."""
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("at", "token")))["token"]
    templates = (
        shapes.select("core", F.posexplode(F.split("shape", " ")).alias("at", "token"))
        .groupBy("core", "at")
        .agg(template_token.alias("token"))
        .groupBy("core")
        .agg(F.array_join(ordered_tokens, " ").alias("template"))
    )
    shape_cores = shapes.select("shape_id", "core", "first")
    return lookup(shape_cores, templates, ["core"], "inner", HotKeys(shape_cores)).drop(
        "core"
    )
