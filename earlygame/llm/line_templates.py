"""Remove boilerplate lines, including those whose names, dates or counters vary between pages.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017): the token
count and leading tokens select a leaf, and the lines in each leaf are generalised into templates.
A streaming parser does this in arrival order. Here a line shares a template with every line in its
leaf that matches it in enough positions, so the result is independent of input order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.llm.arrays import let
from earlygame.llm.corpus import text_digest, text_or_empty, split_words
from earlygame.llm.line_forms import Stage, find_recurring_patterns
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk, workspace
from earlygame.operators.joins import HotKeys, salted_join

WILDCARD = "<*>"
# Lines with more tokens than this are unlikely to appear in two texts by chance.
LONG_LINE_TOKENS = 50
# Minimum shingle similarity between two texts that are each 0.8 similar to the same original.
FAMILY_SIMILARITY_THRESHOLD = 0.6
SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateTree:
    """Settings and column expressions for parsing lines into templates.

    depth: leading tokens that select the leaf, along with the token count. The rest are fields.
    similarity: minimum fraction of a line's tokens that must be constant in its template.
    """

    depth: int = 2
    similarity: float = 0.7

    def __post_init__(self):
        if self.depth < 0 or not 0 < self.similarity <= 1:
            raise ValueError("need depth >= 0 and a similarity in (0, 1]")

    def tokens(self, line: Column) -> Column:
        """Tokenize a line, masking tokens that contain a digit unless no letters would remain."""
        masked = F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
        return split_words(
            F.when(line.rlike("[0-9]") & masked.rlike(r"\pL"), masked).otherwise(line)
        )

    def spelling(self, line: Column) -> Column:
        """Normalise a line to its tokens joined by single spaces. Most lines need no change."""
        has_extra_spaces = (
            line.contains("  ") | line.startswith(" ") | line.endswith(" ")
        )
        normalized = F.array_join(self.tokens(line), " ")
        return F.when(
            has_extra_spaces | line.rlike(r"[0-9\t-\r]"), normalized
        ).otherwise(line)

    def leaf(self, normalized: Column) -> Column:
        """Return the leaf key: a hash of the token count and the leading tokens."""
        return F.xxhash64(
            _parts(normalized, " "), F.substring_index(normalized, " ", self.depth)
        )

    def fields(self, normalized: Column) -> Column:
        """Hash each token that may vary within a leaf."""
        hashes = F.transform(F.split(normalized, " "), lambda token: F.hash(token))
        return F.slice(hashes, self.depth + 1, F.octet_length(normalized))

    def slack(self, n_tokens: Column) -> Column:
        """Return the maximum number of variable fields; at least one field stays constant."""
        min_constant_tokens = F.ceil(n_tokens * self.similarity - 1e-9).cast("int")
        return n_tokens - F.greatest(min_constant_tokens, F.lit(self.depth + 1))

    def render(self, line: Column, variable_positions: Column) -> Column:
        """Render a line's template as text, with wildcards at the variable field positions."""

        def index_tokens(
            positions: Column, get_token: Callable[[Column], Column]
        ) -> Column:
            return F.transform(
                positions, lambda i: F.struct(i.alias("at"), get_token(i).alias("word"))
            )

        def mask_variables(tokens: Column) -> Column:
            masked_positions = F.transform(
                variable_positions, lambda position: position + self.depth
            )
            constant_positions = F.array_except(
                F.sequence(F.lit(0), F.size(tokens) - 1), masked_positions
            )
            wildcards = index_tokens(masked_positions, lambda _: F.lit(WILDCARD))
            return F.sort_array(
                F.concat(
                    index_tokens(constant_positions, lambda i: tokens[i]), wildcards
                )
            )["word"]

        tokens = self.tokens(line)
        template_tokens = F.when(F.size(variable_positions) == 0, tokens).otherwise(
            let(tokens, mask_variables)
        )
        return F.array_join(template_tokens, " ")


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 3,
    keep_one: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove from `text` each line whose template occurs in at least `min_texts` distinct texts.

    For lines longer than `LONG_LINE_TOKENS` tokens, two distinct texts are always sufficient.

    Adds `n_lines`, the line count before removal, and `dropped_templates`, one per removed line.
    With `keep_one`, the text with the lowest hash retains the template so that its content stays in
    the corpus. Its near duplicates retain it too, so downstream deduplication can still match them.

    All rows are preserved, even if every line is removed. Duplicate texts and rows count once and
    get the same result; repeats within a single text do not make a template recurring. Blank lines
    are kept and null texts stay null. Ids may be null and are used only to distribute work. Every
    token of a line is compared regardless of line or text length, in near-linear time. Lines are
    shuffled by leaf and processed as hashes from then on; texts are shuffled for the final rewrite.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    rows = passthrough.rows.withColumn("digest", text_digest())
    with workspace(docs.sparkSession, "line-templates") as stage:
        lines = stage(_parse_lines(rows, tree))
        hot_digests = HotKeys.find(lines.where("number = 0"), "digest")
        candidates = stage(
            _filter_frequent_leaves(lines.where("leaf IS NOT NULL"), tree, min_texts)
        )
        candidates = candidates.withColumn("fields", tree.fields(F.col("spelling")))
        lines_to_drop = (
            salted_join(
                candidates,
                find_recurring_patterns(candidates, min_texts, stage),
                "form",
                by="line",
            )
            .select("digest", "number", "owner", "variables")
            .distinct()
        )
        if keep_one:
            lines_to_drop = _filter_unrelated_to_owner(
                stage(lines_to_drop), rows, stage
            )
        sorted_drops = F.sort_array(F.collect_list(F.struct("number", "variables")))
        drops_per_text = stage_to_disk(
            lines_to_drop.groupBy("digest").agg(sorted_drops.alias("doomed"))
        )
    marked = hot_digests.join(rows, drops_per_text, by="doc_id", how="left")
    return passthrough.restore(
        _remove_marked_lines(marked, tree), "n_lines", "dropped_templates"
    )


def _parts(text: Column, separator: str) -> Column:
    """Count the parts delimited by a single ASCII character without splitting the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def _parse_lines(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Explode texts into normalised lines with their leaf keys; blank lines get a null leaf."""
    lines = F.posexplode(F.split(text_or_empty(), "\n")).alias("number", "line")
    return (
        rows.select("digest", lines)
        .select("digest", "number", tree.spelling(F.col("line")).alias("spelling"))
        .withColumn(
            "leaf", F.when(F.col("spelling") != "", tree.leaf(F.col("spelling")))
        )
        .withColumn("line", F.monotonically_increasing_id())
    )


def _filter_frequent_leaves(
    lines: DataFrame, tree: TemplateTree, min_texts: int
) -> DataFrame:
    """Keep lines whose leaf spans enough texts to recur, as input for `find_recurring_patterns`."""
    lines = lines.withColumn("holder", F.xxhash64("digest"))
    n_tokens = F.col("n_tokens")
    has_enough_texts = (F.min("holder") != F.max("holder")) | F.lit(min_texts < 2)
    leaves = (
        lines.groupBy("leaf")
        .agg(has_enough_texts.alias("enough"))
        .where("enough")
        .select("leaf")
    )
    quorum = F.when(n_tokens > LONG_LINE_TOKENS, min(min_texts, 2)).otherwise(min_texts)
    return (
        salted_join(lines, leaves, "leaf", by="line")
        .withColumns(
            {"form": F.xxhash64("spelling"), "n_tokens": _parts(F.col("spelling"), " ")}
        )
        .withColumns({"slack": tree.slack(n_tokens), "quorum": quorum})
    )


def _filter_unrelated_to_owner(
    lines_to_drop: DataFrame, rows: DataFrame, stage: Stage
) -> DataFrame:
    """Restrict `lines_to_drop` to texts outside the template owner's near-duplicate cluster.

    An owner at the edge of a cluster is similar to only some of its members. The closest of those
    is usually the original, so texts similar to that one also count as part of the cluster.
    """
    sketches = stage(_build_sketches(rows))
    pair_keys = ["holder", "owner"]
    non_owner_lines = lines_to_drop.withColumn("holder", F.xxhash64("digest")).where(
        "holder != owner"
    )
    is_similar = F.col("likeness") >= FAMILY_SIMILARITY_THRESHOLD
    scored_pairs = stage(
        _with_jaccard_estimate(
            stage(non_owner_lines.select(pair_keys).distinct()), "owner", sketches
        )
    )
    closest = F.max(F.struct("likeness", "holder"))["holder"].alias("closest")
    nearest_neighbors = stage(
        scored_pairs.where(is_similar).groupBy("owner").agg(closest)
    )
    dissimilar_pairs = scored_pairs.where(~is_similar).select(pair_keys)
    neighbor_pairs = stage(
        salted_join(dissimilar_pairs, nearest_neighbors, "owner", by="holder")
    )
    indirect_matches = stage(
        _with_jaccard_estimate(neighbor_pairs, "closest", sketches)
    ).where(is_similar)
    return non_owner_lines.join(
        dissimilar_pairs.join(indirect_matches, pair_keys, "left_anti"),
        pair_keys,
        "left_semi",
    )


def _bottom_k_hashes(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, SKETCH_SIZE)


def _build_sketches(rows: DataFrame) -> DataFrame:
    """Build a bottom-k `sketch` of shingle hashes for each distinct text, keyed by `holder`."""
    words = F.col("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.hash(F.slice(words, start, SHINGLE_WORDS))
    )
    return (
        rows.withColumn(
            "words",
            F.transform(split_words(F.lower(text_or_empty())), lambda w: F.hash(w)),
        )
        .select(F.xxhash64("digest"), _bottom_k_hashes(F.array_distinct(shingles)))
        .toDF("holder", "sketch")
        .distinct()
    )


def _with_jaccard_estimate(
    pairs: DataFrame, other_col: str, sketches: DataFrame
) -> DataFrame:
    """Add the estimated Jaccard similarity between each `holder` and the text in `other_col`.

    The estimate is the fraction of the union's bottom-k hashes in both sketches (Broder, 1997).
    """
    union_sketch = _bottom_k_hashes(F.array_union("sketch", "its"))
    intersection = F.array_intersect("sketch", "its")
    similarity = F.size(F.array_intersect(union_sketch, intersection)) / F.size(
        union_sketch
    )
    return (
        salted_join(pairs, sketches.toDF(other_col, "its"), other_col, by="holder")
        .join(sketches, "holder")
        .select(*pairs.columns, similarity.alias("likeness"))
    )


def _remove_marked_lines(marked: DataFrame, tree: TemplateTree) -> DataFrame:
    lines_to_drop = F.col("doomed")
    is_unchanged = F.isnull("doomed")
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), lines_to_drop["number"]
    )
    cleaned_text = F.concat_ws(
        "\n", F.transform(retained_indices, lambda index: lines[index])
    )
    templates = F.transform(
        lines_to_drop,
        lambda entry: tree.render(lines[entry["number"]], entry["variables"]),
    )
    return marked.withColumn(
        "lines", F.when(~is_unchanged, F.split("text", "\n"))
    ).withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(cleaned_text),
            "n_lines": _parts(text_or_empty(), "\n"),
            "dropped_templates": F.when(is_unchanged, F.array()).otherwise(templates),
        }
    )
