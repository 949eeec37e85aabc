"""Reconstruct conversation threads from quoted text, using only Spark.

Email and forum replies quote earlier messages with nested ``>`` prefixes. The quotes are used to
identify each message's parent, and are then removed as duplicate text.
"""

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kickabout.llm.corpus import (
    TERM_CHARACTERS,
    accumulate,
    indices,
    null_safe_skew_join,
    let,
    text_or_empty,
)
from kickabout.operators.aggregates import union_all
from kickabout.operators.ordering import add_global_row_number, add_running_aggregate
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize, materialize_measured

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"
CODE_FENCE_PATTERN = r"^ {0,3}(?:```|~~~)"

# Matches a quote attribution line ("... wrote:") in English, German, French or Spanish.
ATTRIBUTION_PATTERN = (
    r"(?md)^(?=.*\b(?:wrote|writes|schrieb|a écrit|escribió)).*:[ \t\r]*\n(?=\s*+>)"
)

_TERM_SEPARATOR_PATTERN = f"[^{TERM_CHARACTERS}]+"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s|\n[ \t\r]*+\n"

# Each pointer-jumping pass over the reply trees multiplies the jump distance by this factor.
_HOPS_PER_PASS = 4

# A passage's occurrences are partitioned across tasks in ranges of this many messages.
_MESSAGES_PER_RANGE = 256

_QUOTE_KEYS = ["message", "level"]


def split_quote_blocks(text: Column) -> Column:
    """Split text into (level, body) blocks of consecutive lines at the same quote level.

    Quote prefixes and attribution lines are removed. Lines in fenced code are treated as unquoted.
    """

    def parse_lines(lines: Column) -> Column:
        def parse_line(line: Column, fence_count: Column) -> Column:
            quote_prefix = when(
                fence_count % 2 == 0, regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            return let(
                quote_prefix,
                lambda prefix: struct(
                    regexp_count(prefix, lit(">")).alias("level"),
                    substr(line, length(prefix) + 1).alias("body"),
                ),
            )

        is_fence = transform(
            lines, lambda line: line.rlike(CODE_FENCE_PATTERN).cast("int")
        )
        return zip_with(lines, accumulate(is_fence, add), parse_line)

    def group_into_blocks(lines: Column) -> Column:
        def build_block(start: Column, next_start: Column) -> Column:
            block_lines = F.slice(
                lines, start + 1, coalesce(next_start, size(lines)) - start
            )
            body = array_join(block_lines["body"], "\n")
            return struct(lines[start]["level"].alias("level"), body.alias("body"))

        block_starts = F.filter(
            indices(size(lines)),
            lambda i: ~lines[i]["level"].eqNullSafe(get(lines, i - 1)["level"]),
        )
        return let(
            block_starts,
            lambda starts: transform(
                starts, lambda start, i: build_block(start, get(starts, i + 1))
            ),
        )

    return let(
        let(split(regexp_replace(text, ATTRIBUTION_PATTERN, ""), "\n"), parse_lines),
        group_into_blocks,
    )


def extract_passages(body: Column) -> Column:
    """Return a block's distinct sentences and lines, lowercased and without punctuation.

    Sentences still match if a quote was rewrapped, and lines still match if it was truncated.
    """
    passages = array_union(split(body, _SENTENCE_BREAK_PATTERN), split(body, "\n"))
    normalized = transform(
        passages,
        lambda passage: trim(
            regexp_replace(lower(passage), _TERM_SEPARATOR_PATTERN, " ")
        ),
    )
    return array_remove(array_distinct(normalized), "")


def link_quotes(parsed: DataFrame) -> DataFrame:
    """Link quoted passages to their source messages.

    Takes rows of (conv_id, message, blocks) and returns (message, level, original, matched).

    For each message and quote level, the source is the earlier message in the conversation whose
    unquoted text overlaps the quote most, with ties going to the latest. A passage's ``original``
    is that source if it contains the passage, otherwise the nearest earlier message that does, or
    null if there is none. ``matched`` is the total length of the passages.
    """
    passage_key = struct("conv_id", xxhash64("passage").alias("hash")).alias("passage")
    hashed_passages = materialize(
        parsed.select("conv_id", "message", inline("blocks"))
        .withColumn("passage", explode(extract_passages(col("body"))))
        .select(*_QUOTE_KEYS, passage_key, length("passage").alias("length"))
        .groupBy(*_QUOTE_KEYS, "passage")
        .agg(F.sum("length").alias("length"))
    )
    is_unquoted = col("level") == 0
    message_id = col("message")
    passage_sources = hashed_passages.filter(is_unquoted).select(
        "passage", message_id.alias("original")
    )

    # Sort a message's quotes before its unquoted text so that it cannot be its own source.
    occurrences = hashed_passages.withColumn(
        "order", 2 * message_id + is_unquoted.cast("int")
    )
    range_id = floor(message_id / _MESSAGES_PER_RANGE)
    source_id = when(is_unquoted, message_id)
    with_nearest = add_running_aggregate(
        occurrences, ["passage"], "order", source_id, F.max, "nearest", stretch=range_id
    )
    quotes = materialize(with_nearest.filter(~is_unquoted).drop("order"))

    matched_quotes = quotes.filter(col("nearest").isNotNull())
    ambiguous = materialize(
        matched_quotes.groupBy(*_QUOTE_KEYS)
        .agg(F.min("nearest").alias("original"), F.max("nearest").alias("latest"))
        .filter(col("original") < col("latest"))
        .drop("latest")
    )
    original = col("nearest")
    if not ambiguous.isEmpty():
        quotes = _look_up(
            join_skewed(
                quotes,
                _resolve_quote_sources(matched_quotes, ambiguous, passage_sources),
                _QUOTE_KEYS,
            ),
            passage_sources,
        )
        original = when(col("holds"), col("original")).otherwise(original)
    links = quotes.groupBy(*_QUOTE_KEYS, original.alias("original"))
    return links.agg(F.sum("length").alias("matched"))


def _resolve_quote_sources(
    quotes: DataFrame, initial_candidates: DataFrame, passage_sources: DataFrame
) -> DataFrame:
    """Return (message, level, original): the best source for each quote with an initial candidate.

    The initial candidate is the earliest of the passages' nearest sources. No later message
    contains the whole quote, so a full match is final. Otherwise, prefix filtering finds all
    messages that could score at least as well: those that match more than just the quote's most
    frequent passages.
    """

    def compute_overlaps(candidates: DataFrame) -> DataFrame:
        candidate_passages = _look_up(
            join_skewed(quotes, candidates, _QUOTE_KEYS, "inner"), passage_sources
        )
        return candidate_passages.groupBy(*_QUOTE_KEYS, "original").agg(
            F.sum(when(col("holds"), col("length"))).alias("matched"),
            F.sum("length").alias("quoted"),
        )

    initial_overlaps = materialize(compute_overlaps(initial_candidates))
    partial_matches = initial_overlaps.filter(col("matched") < col("quoted")).select(
        *_QUOTE_KEYS, "matched"
    )
    source_counts = passage_sources.groupBy("passage").agg(count("*").alias("holders"))
    frequency_window = Window.partitionBy(*_QUOTE_KEYS).orderBy(
        desc("holders"), "passage"
    )
    selective_passages = (
        join_skewed(
            join_skewed(quotes, partial_matches, _QUOTE_KEYS, "inner"),
            source_counts,
            "passage",
            "inner",
        )
        .withColumn("so_far", F.sum("length").over(frequency_window))
        .filter(col("so_far") >= col("matched"))
    )
    alternatives = (
        join_skewed(selective_passages, passage_sources, "passage", "inner")
        .filter(col("original") < col("message"))
        .select(*_QUOTE_KEYS, "original")
        .distinct()
    )
    best_source = F.max(struct("matched", "original"))["original"].alias("original")
    return materialize(
        union_all([initial_overlaps, compute_overlaps(alternatives)])
        .groupBy(*_QUOTE_KEYS)
        .agg(best_source)
    )


def _look_up(df: DataFrame, passage_sources: DataFrame) -> DataFrame:
    """Add a ``holds`` column: true if ``original`` contains ``passage`` unquoted, otherwise null."""
    return join_skewed(
        df, passage_sources.withColumn("holds", lit(True)), ["passage", "original"]
    )


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Return (conv_id, position, depth, turn, reply_to, role, text) for each row of ``messages``.

    The input has columns (conv_id, turn, role, text). A message's parent is the one it quotes most
    at the outermost quote level with a known source, with ties going to the latest. ``reply_to`` is
    the parent's turn. ``position`` is the zero-based depth-first order: each reply comes after its
    parent and before the parent's later siblings. Root messages have ``depth`` 0 and keep their
    relative order.

    ``text`` has quotes removed and may be empty; text without quotes is unchanged. Null turns sort
    last, rows with the same turn are ordered by role and text hash, and null ids form a single
    conversation. No step requires collecting a whole conversation in one task.
    """
    parsed = messages.select(
        "conv_id", "turn", "role", split_quote_blocks(text_or_empty()).alias("blocks")
    )
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", xxhash64("blocks")]
    parsed = add_global_row_number(materialize(parsed), sort_keys, "message")

    parent_priority = struct(-col("level"), "matched", "original")
    parents = (
        link_quotes(parsed)
        .filter(col("original").isNotNull())
        .groupBy("message")
        .agg(F.max(parent_priority)["original"].alias("parent"))
    )
    replies = materialize(
        parsed.select("conv_id", "message").join(parents, "message", "left")
    )
    parent_turns = parsed.select(
        col("message").alias("parent"), col("turn").alias("reply_to")
    )
    reply_targets = join_skewed(
        replies.drop("conv_id"), parent_turns, "parent", "inner"
    )

    unquoted_blocks = F.filter("blocks", lambda block: block["level"] == 0)
    text = array_join(unquoted_blocks["body"], "\n")
    text = when(
        size(unquoted_blocks) < size("blocks"), btrim(text, lit("\r\n"))
    ).otherwise(text)
    return (
        parsed.withColumn("text", text)
        .join(_compute_depth_first_order(replies), "message")
        .join(reply_targets, "message", "left")
        .select("conv_id", "position", "depth", "turn", "reply_to", "role", "text")
    )


def _compute_depth_first_order(replies: DataFrame) -> DataFrame:
    """Return (message, position, depth) for the reply forests given as (conv_id, message, parent).

    Both values are prefix sums over each conversation's Euler tour (Tarjan and Vishkin, 1985).
    Pointer jumping computes them in a logarithmic number of passes, even for a single long reply
    chain. A conversation is excluded from further passes once its sums are complete.
    """
    steps, metrics = materialize_measured(
        _build_euler_tour(replies), longest=F.max("steps")
    )
    jump_distance, finished = 1, []
    while jump_distance < (metrics["longest"] or 0):
        finished.append(steps.filter(col("steps") <= jump_distance))
        steps = steps.filter(col("steps") > jump_distance)
        predecessors = steps.select("step", "previous", "entered", "depth")
        predecessors = predecessors.toDF(
            "previous", "further", "entered_there", "depth_there"
        )
        for _ in range(_HOPS_PER_PASS - 1):
            steps = steps.join(predecessors, "previous", "left").select(
                "step",
                # Give completed steps distinct sentinel values to avoid skew on the join key.
                coalesce("further", -col("step")).alias("previous"),
                (col("entered") + zeroifnull("entered_there")).alias("entered"),
                (col("depth") + zeroifnull("depth_there")).alias("depth"),
                "steps",
            )
        steps = materialize(steps)
        jump_distance = jump_distance * _HOPS_PER_PASS
    return (
        union_all([*finished, steps])
        .filter(col("step") % 2 == 0)
        .select(shiftright("step", 1), col("entered") - 1, col("depth") - 1)
        .toDF("message", "position", "depth")
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Link the entry (2m) and exit (2m + 1) steps of each message m to their ``previous`` step.

    The first step of a tour points to a negative sentinel that matches no step.
    """
    message_id = col("message")
    conversations = replies.groupBy("conv_id").agg(
        (-F.min(message_id)).alias("top"), (2 * count("*")).alias("steps")
    )
    nodes = null_safe_skew_join(replies, conversations, "conv_id").select(
        "message", coalesce("parent", "top").alias("parent"), "steps"
    )
    nodes = add_global_row_number(nodes, ["parent", "message"], "rank")
    previous_siblings = nodes.select(
        "parent", (col("rank") + 1).alias("rank"), message_id.alias("elder")
    )
    last_children = (
        nodes.groupBy("parent").agg(F.max(message_id)).toDF("message", "last_reply")
    )

    def build_step(
        step_id: Column, previous_id: Column, position_delta: int, depth_delta: int
    ) -> Column:
        return struct(
            step_id.alias("step"),
            previous_id.alias("previous"),
            lit(position_delta).cast("long").alias("entered"),
            lit(depth_delta).cast("long").alias("depth"),
        )

    entry_step = build_step(
        2 * message_id, coalesce(2 * col("elder") + 1, 2 * col("parent")), 1, 1
    )
    exit_step = build_step(
        2 * message_id + 1, coalesce(2 * col("last_reply") + 1, 2 * message_id), 0, -1
    )
    return (
        nodes.join(previous_siblings, ["parent", "rank"], "left")
        .join(last_children, "message", "left")
        .select(inline(array(entry_step, exit_step)), "steps")
    )
