"""Detect benchmark items in documents, including variants with different numbers, names or units.

Each item's template (see ``templates``) is split into sliding *windows* of a few tokens. A window
matches where a document has the same fixed words, a number, unit or pronoun in each slot of that
type, and any token in each name slot. Matching ignores the document's case. A window with too few
fixed words is *literal* and must match exactly.

1. Each window has an *anchor*: its first bigram that contains no name. At each occurrence of an
   anchor in a document, the surrounding tokens are hashed using the *shapes* of that anchor's
   windows, which mask out names. The resulting 64-bit keys are pre-filtered with a Bloom filter and
   joined to the benchmark's keys.
2. A window shared by many items, such as instruction boilerplate, is *common*. Its tokens do not
   count as evidence, and it is looked up only for candidate items found through a rarer window.
3. Matches are grouped into passages, whose slots must be *consistent*: the item's names and units
   map one-to-one to the document's. This holds for a reparameterised question, but not for text
   that merely has a similar structure. Numbers are often equal by chance, so they are exempt.

Only built-in DataFrame functions are used. The documents are scanned once, and each document
position matches at most one position of an item, however repetitive either text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsieve.frames import run_concurrently, is_broadcastable
from boxsieve.llm import templates
from boxsieve.llm.documents import select_id_and_text, exclude_doc_ids
from boxsieve.llm.templates import NAME, UNIT, WordLists, is_slot
from boxsieve.llm.words import sanitize_text
from boxsieve.skew import lookup_join, with_group_totals
from boxsieve.storage import ScratchDir, materialize

#: Row limits for the broadcast Bloom filter and anchor table, regardless of benchmark size.
FILTER_CELLS = 1 << 21
ANCHOR_CELLS = 1 << 19


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine whether a document contains a benchmark item."""

    #: Window size in tokens. A shorter item forms a single window.
    window: int = 8
    #: Minimum tokens in an item, a window's fixed part or the evidence, to avoid chance matches.
    min_fixed: int = 4
    #: A window or a whole template is common if it occurs in more than this many distinct items.
    max_items: int = 3
    #: Minimum slot consistency of a passage, defined as 1 - (conflicting values / slots).
    min_consistency: float = 0.8
    #: Evidence must reach ``min_tokens``, or ``min_coverage`` of the tokens outside common windows.
    min_tokens: int = 13
    min_coverage: float = 0.5
    word_lists: WordLists = WordLists()

    def __post_init__(self) -> None:
        if not 2 <= self.min_fixed <= self.window <= 16:
            raise ValueError("matching needs 2 <= min_fixed <= window <= 16")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item ``(item_id, text)`` that it contains.

    A document contains an item if it has enough *evidence*: matched tokens, excluding changed names
    and tokens in common windows. Matching every window also qualifies, unless only names have
    changed. Duplicate items count as one, but all are reported. Items that share a common template
    are distinguished by exact match, and reparameterised variants are attributed to the first one.

    The output columns are ``doc_id``, ``item_id``, ``n_matched`` (matched item tokens),
    ``n_evidence``, ``coverage`` (fraction of item tokens matched), ``slot_consistency`` (minimum
    over passages) and ``reparameterised`` (whether any slot value differs). Uncontaminated
    documents are omitted.

    Thresholds are inclusive. Null, empty and too-short texts never match. Rows with duplicate or
    null ids are matched independently and the best match is reported, so duplicate rows do not
    affect the result.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        index = _BenchmarkIndex(benchmark, config, scratch)
        candidate_windows = scratch.write(index.likely_windows(documents))
        match_stats = _aggregate_passages(
            _group_into_passages(index.matches(candidate_windows)), config
        )
        contaminated = _filter_contaminated(
            lookup_join(match_stats, index.patterns, ["pattern"], ["row"]), config
        )
        metric_cols = [
            "n_matched",
            "n_evidence",
            "coverage",
            "slot_consistency",
            "reparameterised",
        ]
        by_item = lookup_join(contaminated, index.items, ["pattern"], ["row"]).groupBy(
            "doc_id", "item_id"
        )
        best_matches = by_item.agg(F.max(F.struct(*metric_cols)).alias("best"))
        return materialize(best_matches.select("doc_id", "item_id", "best.*"))


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null id are kept."""
    return exclude_doc_ids(documents, find_contamination(documents, benchmark, config))


class _BenchmarkIndex:
    """Persisted window index of a benchmark's *patterns* (distinct items, templated or literal)."""

    def __init__(self, benchmark: DataFrame, config: MatchConfig, scratch: ScratchDir):
        self._matching, self._scratch = config, scratch
        items = scratch.write(_patterns(benchmark, config, scratch))
        windows = scratch.write(
            _build_item_windows(items.dropDuplicates(["pattern"]), config)
        )
        windows = with_group_totals(
            windows, ["key"], ["text"], n_items=F.count_distinct("text")
        )
        self._windows = windows = scratch.write(windows.filter("is_used"))

        is_common = F.col("n_items") > config.max_items
        position = F.col("place")
        common_positions = F.when(
            is_common, F.sequence(position, position + F.col("shape.width") - 1)
        )
        patterns = windows.groupBy("pattern", "n_tokens").agg(
            F.array_distinct(F.flatten(F.collect_list(common_positions))).alias(
                "common"
            ),
            F.min_by("key", F.struct("n_items", "n_fixed", "key")).alias("rarest_key"),
        )
        window_struct = F.expr(
            "struct(place AS item_place, words AS item_words, template)"
        )
        by_key = windows.groupBy("pattern", "key", is_common.alias("is_common"))
        by_key = by_key.agg(
            F.sort_array(F.collect_list(window_struct)).alias("windows")
        )
        #: ``(pattern, n_tokens, common)``; ``common`` lists the token positions in common windows.
        self.patterns, self._by_key = run_concurrently(
            benchmark.sparkSession,
            lambda: scratch.write(patterns),
            lambda: scratch.write(by_key),
        )
        self.items = items.select("pattern", "item_id").distinct()

    def likely_windows(self, documents: DataFrame) -> DataFrame:
        """Return the document windows that match a benchmark window, plus rare false positives.

        Each key sets four bits in one Bloom filter cell. ``place`` is null for literal windows,
        since only template windows need a position.
        """
        shapes, n_cells = self._shapes_by_anchor()
        docs = select_id_and_text(documents).withColumn(
            "row", F.monotonically_increasing_id()
        )
        docs = _tokenize(docs, self._matching).drop("text")
        anchor_position = F.col("at")
        position = F.col("place")
        width = F.col("shape.width")
        anchors = docs.withColumn("at", F.explode(_window_positions(F.lit(2))))
        anchors = anchors.withColumn(
            "anchor", _anchor_hash(anchor_position).bitwiseAND(n_cells - 1)
        )
        windows = (
            anchors.join(F.broadcast(shapes), "anchor")
            .withColumn("shape", F.explode("shapes"))
            .withColumn("place", anchor_position - F.col("shape.lead"))
            .filter((position >= 0) & (position + width <= F.size("words")))
            .withColumn("key", _window_key(self._matching))
        )

        cell_sql = f"key & {FILTER_CELLS - 1} AS cell"
        bits_sql = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (32, 38, 44, 50)
        )
        bloom_filter = self._by_key.groupBy(F.expr(cell_sql)).agg(
            F.expr(f"bit_or({bits_sql}) AS bits")
        )
        probed = windows.selectExpr("*", cell_sql).join(
            F.broadcast(bloom_filter), "cell"
        )
        return probed.filter(f"(({bits_sql}) & ~bits) = 0").select(
            "row",
            "doc_id",
            "key",
            F.when(~F.col("shape.is_literal"), position).alias("place"),
            F.slice("words", position + 1, width).alias("words"),
        )

    def matches(self, candidate_windows: DataFrame) -> DataFrame:
        """Join each row's :meth:`likely_windows` to the windows of its candidate patterns.

        If a window repeats within an item, a row's occurrences are assigned to the repeats
        round-robin. Occurrences of a literal window are identical, so they are shuffled as a single
        row with a count.
        """
        selective_keys = self._by_key.filter("NOT is_common").select("pattern", "key")
        selective_keys = selective_keys.union(
            self.patterns.select("pattern", "rarest_key")
        )
        candidate_patterns = lookup_join(
            candidate_windows.select("row", "key"), selective_keys, ["key"], ["row"]
        )
        candidate_patterns = candidate_patterns.select("row", "pattern").distinct()
        pattern_windows = lookup_join(
            candidate_patterns, self._by_key, ["pattern"], ["row"]
        )

        occurrence_index = (
            F.row_number().over(Window.partitionBy("row", "key").orderBy("place")) - 1
        )
        window_counts = (
            candidate_windows.groupBy(*candidate_windows.columns)
            .count()
            .withColumn("turn", occurrence_index)
        )
        item_windows_sql = (
            "inline(slice(windows, turn % size(windows) + 1, int(count)))"
        )
        return window_counts.join(pattern_windows, ["row", "key"]).selectExpr(
            *candidate_windows.columns, "pattern", item_windows_sql
        )

    def _shapes_by_anchor(self) -> tuple[DataFrame, int]:
        """Bucket shapes by the low bits of their anchor, using as many bits as a broadcast allows.

        Fewer bits mean that more non-matching shapes are tried, but no match is missed.
        """
        n_cells = ANCHOR_CELLS
        while True:
            cell = F.col("anchor").bitwiseAND(n_cells - 1).alias("anchor")
            entries = self._scratch.write(
                self._windows.select(cell, "shape").distinct()
            )
            if n_cells == 1 or is_broadcastable(5 * entries.count()):
                return (
                    entries.groupBy("anchor").agg(F.expr("collect_list(shape) shapes")),
                    n_cells,
                )
            n_cells = max(n_cells // 4, 1)


def _tokenize(df: DataFrame, config: MatchConfig) -> DataFrame:
    tokenized = df.withColumn("words", templates.extract_words("text"))
    return tokenized.withColumn(
        "nameless", templates.build_base_template("words", config.word_lists)
    )


def _window_positions(width: Column) -> Column:
    """Return the start position of every window of ``width`` tokens in ``words``."""
    return F.when(
        F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)
    )


def _anchor_hash(position: Column) -> Column:
    return F.xxhash64(F.get("nameless", position), F.get("nameless", position + 1))


def _window_key(config: MatchConfig) -> Column:
    """Hash the window starting at ``place``, using only the tokens selected by ``shape.mask``."""
    token_sql = (
        "if(shape.is_literal, get(words, place + {0}), get(nameless, place + {0}))"
    )
    masked_token_sql = f"if(getbit(shape.mask, {{0}}) = 1, {token_sql}, NULL)"
    hash_args_sql = ", ".join(map(masked_token_sql.format, range(config.window)))
    return F.expr(
        f"xxhash64(shape.is_literal, shape.width, shape.mask, {hash_args_sql})"
    )


def _patterns(
    benchmark: DataFrame, config: MatchConfig, scratch: ScratchDir
) -> DataFrame:
    """Build a template pattern for every item, plus a literal pattern if its template is common.

    Among items that share a common template, only the first item's template pattern has ``is_used``
    set. In a single-window item, a capitalized first word does not become a name slot, because one
    slot would have too much weight in the match.
    """
    items = _tokenize(
        benchmark.select("item_id", sanitize_text().alias("text")), config
    )
    name_start_sql = f"int(size(words) <= {config.window})"
    template = templates.with_name_slots(
        "nameless", "text", config.word_lists, name_start_sql
    )
    items = items.withColumn("template", template).filter(
        F.size("words") >= config.min_fixed
    )
    items = items.withColumns(
        {"text": F.xxhash64("words"), "family": F.xxhash64("template")}
    )
    items = with_group_totals(
        scratch.write(items),
        ["family"],
        ["text"],
        is_common=F.count_distinct("text") > config.max_items,
        first_text=F.min_by("text", F.struct("item_id", "text")),
    )
    return items.selectExpr(
        "item_id",
        "text",
        "words",
        "nameless",
        "template",
        "is_common AND text != first_text AS is_later",
        "explode(array_distinct(array(false, is_common))) AS is_literal",
    ).selectExpr(
        "*",
        "xxhash64(text, template, is_literal) AS pattern",
        "is_literal OR NOT is_later AS is_used",
    )


def _build_item_windows(patterns: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode patterns into windows. ``shape.lead`` is the anchor's offset within the window."""
    position = F.col("place")
    width = F.least(F.size("words"), F.lit(config.window))
    template = F.col("template")
    anchor_offset = F.col("lead")
    is_literal = F.col("is_literal")
    is_compared = [
        F.nvl(F.get(template, i), F.lit(NAME)) != NAME for i in range(config.window)
    ]
    needs_exact_match = anchor_offset.isNull() | (F.col("n_fixed") < config.min_fixed)
    candidate_offsets = (
        F.when(a & b, i) for i, (a, b) in enumerate(zip(is_compared, is_compared[1:]))
    )
    mask = sum(flag.cast("int") * (1 << i) for i, flag in enumerate(is_compared))
    shape = F.struct(
        is_literal,
        width.alias("width"),
        F.when(is_literal, 0).otherwise(anchor_offset).alias("lead"),
        F.when(is_literal, F.pow(2, width).cast("int") - 1)
        .otherwise(mask)
        .alias("mask"),
    )
    return (
        patterns.withColumn("place", F.explode(_window_positions(width)))
        .withColumn("template", F.slice(template, position + 1, width))
        .withColumn("n_fixed", width - F.size(F.filter(template, is_slot)))
        .withColumn("lead", F.coalesce(*candidate_offsets))
        .withColumn("is_literal", is_literal | needs_exact_match)
        .withColumn("shape", shape)
        .select(
            *["pattern", "is_used", "text", "place", "template", "n_fixed", "shape"],
            F.size("words").alias("n_tokens"),
            _window_key(config).alias("key"),
            _anchor_hash(position + F.col("shape.lead")).alias("anchor"),
            F.slice("words", position + 1, width).alias("words"),
        )
    )


def _group_into_passages(matches: DataFrame) -> DataFrame:
    """Group matched windows into passages and collect the item positions that each one matches.

    Windows in a passage have roughly the same offset from the item, allowing for a few inserted or
    deleted tokens. All literal windows form one additional passage.
    """
    offset = F.col("place") - F.col("item_place")
    window_spec = Window.partitionBy("row", "pattern").orderBy(offset)
    follows_gap = offset - F.lag(offset).over(window_spec) > F.size("words")
    passage_id = F.when(offset.isNotNull(), F.count_if("follows_gap").over(window_spec))
    with_passage_ids = matches.withColumn("follows_gap", follows_gap).withColumn(
        "passage", passage_id
    )
    tokens = with_passage_ids.select("*", F.posexplode("template").alias("i", "part"))

    position = F.col("item_place") + F.col("i")
    template_token = F.col("part")
    is_same = F.expr("item_words[i] = words[i]")

    def collect_positions(condition: Column) -> Column:
        return F.collect_set(F.when(condition, position))

    def normalize_slot_value(words_col: str) -> Column:
        """Return the slot's word, stripping a unit's regular plural, which varies by quantity."""
        word = F.col(words_col)[F.col("i")]
        return (
            F.when(template_token == UNIT, F.rtrim(word, F.lit("s")))
            .otherwise(word)
            .alias(words_col)
        )

    binding = F.when(
        template_token.isin(NAME, UNIT),
        F.struct(normalize_slot_value("item_words"), normalize_slot_value("words")),
    )
    passages = tokens.groupBy("row", "pattern", "doc_id", "passage").agg(
        F.collect_set(position).alias("matched"),
        collect_positions(is_same | (template_token != NAME)).alias("confirmed"),
        collect_positions(is_same).alias("same"),
        collect_positions(F.expr("item_words = words")).alias("verbatim"),
        F.collect_set("item_place").alias("starts"),
        collect_positions(F.expr("item_words = words AND i = 0")).alias(
            "verbatim_starts"
        ),
        F.size(collect_positions(is_slot(template_token))).alias("n_slots"),
        F.collect_set(binding).alias("bindings"),
    )
    distinct_counts = (
        F.size(F.array_distinct(f"bindings.{side}")) for side in ("item_words", "words")
    )
    conflict_rate = (F.size("bindings") - F.least(*distinct_counts)) / F.greatest(
        "n_slots", F.lit(1)
    )
    return passages.withColumn(
        "slot_consistency", F.greatest(1 - conflict_rate, F.lit(0.0))
    )


def _aggregate_passages(passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Merge passages per row and pattern, using only the verbatim windows of inconsistent ones."""
    is_consistent = F.col("slot_consistency") >= config.min_consistency

    def union_positions(positions_col: str, verbatim_col: str = "verbatim") -> Column:
        positions = F.when(is_consistent, F.col(positions_col)).otherwise(
            F.col(verbatim_col)
        )
        return F.array_distinct(
            F.flatten(F.collect_set(F.sort_array(positions)))
        ).alias(positions_col)

    return passages.groupBy("row", "pattern", "doc_id").agg(
        *map(union_positions, ["matched", "confirmed", "same"]),
        union_positions("starts", "verbatim_starts"),
        F.min("slot_consistency").alias("slot_consistency"),
    )


def _filter_contaminated(match_stats: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute match metrics and keep the contaminated rows.

    ``match_stats`` must already be joined to the pattern columns.
    """
    n_tokens = F.col("n_tokens")
    n_evidence = F.col("n_evidence")
    n_matched, n_confirmed, n_same = map(F.size, ["matched", "confirmed", "same"])
    coverage_threshold = (n_tokens - F.size("common")) * config.min_coverage
    min_evidence = F.least(
        F.greatest(coverage_threshold, F.lit(config.min_fixed)),
        F.lit(config.min_tokens),
    )
    has_all_windows = F.size("starts") > F.greatest(n_tokens - config.window, F.lit(0))
    is_full_match = has_all_windows & ((n_same == n_tokens) | (n_confirmed > n_same))
    return match_stats.withColumns(
        {
            "n_matched": n_matched.cast("long"),
            "n_evidence": F.size(F.array_except("confirmed", "common")).cast("long"),
            "coverage": n_matched / n_tokens,
            "reparameterised": n_matched > n_same,
        }
    ).filter((n_evidence >= min_evidence) | is_full_match)
