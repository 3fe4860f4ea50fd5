"""Reconstruct reply order in message threads from quoted text, and strip the quotes.

Each quoted passage is normalised, hashed and joined to the earliest message that contains it
unquoted, which identifies each message's parent. Everything runs in Spark SQL, and no step
collects a whole conversation, or all replies to one message, in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import literal, matches, aliased_columns, substitute
from jsonquay.operators.graph import find_roots
from jsonquay.operators.stretches import find_islands
from jsonquay.scratch import materialize

_QUOTE_PREFIX = r"^ {0,3}>[> \t]*"
_ATTRIBUTION = r"\b(wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"(?<=[.!?])\s|\n[ \t]*\n"
_CODE_FENCE = r"\n(?=```)"


def link_replies(messages: DataFrame, min_passage_length: int = 8) -> DataFrame:
    """Strip quotes from each message and compute its parent and position in the thread.

    The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. Outside fenced code, lines
    starting with ``>`` are quotes, with one nesting level per marker. They are removed, along with
    any preceding attribution line such as "Ann wrote:". Quoted sentences and lines are matched on
    their alphanumeric characters, if they have at least ``min_passage_length``, so wrapping, case
    and punctuation are ignored.

    ``reply_to`` is the turn of the earlier message that contributes the most text to the
    shallowest matched quote level; ties go to the latest. ``depth`` is the number of ancestors.
    ``position`` is the zero-based pre-order index: each message is followed by its replies in
    turn order, and root messages keep their order. ``quote_levels`` is the maximum nesting level,
    and ``quoted_turns`` lists the messages quoted at any level.

    NULL text is treated as empty, rows with a NULL ``conv_id`` form one conversation, and NULL
    turns sort last. Equal turns are ordered by content hash, and duplicate rows are dropped.
    """
    normalized_df = messages.selectExpr(
        "conv_id", "turn", "string(role) AS role", "coalesce(string(text), '') AS text"
    )
    sort_key = "turn IS NULL AS late, turn, xxhash64(role, text) AS content, node"
    parsed_df = materialize(
        normalized_df.distinct()
        .withColumn("node", F.monotonically_increasing_id())
        .selectExpr(
            "conv_id",
            "role",
            "node",
            f"struct({sort_key}) AS place",
            f"{_parse_lines()} AS lines",
        )
    )
    sources_df = _find_quote_sources(_extract_passages(parsed_df, min_passage_length))
    links_df = materialize(
        parsed_df.select("conv_id", "node", "place").join(sources_df, "node", "left")
    )
    precedes_quote = (
        "get(lines, i + IF(trim(get(lines, i + 1).body) = '', 2, 1)).level > 0"
    )
    is_attribution = (
        f"({precedes_quote}) <=> true AND {matches('line.body', _ATTRIBUTION)}"
    )
    unquoted_lines = (
        f"filter(lines, (line, i) -> line.level = 0 AND NOT ({is_attribution})).body"
    )
    stripped_df = parsed_df.selectExpr(
        "node",
        "role",
        f"btrim(array_join({unquoted_lines}, '\\n'), '\\n') AS text",
        "array_max(lines.level) AS quote_levels",
    )
    return (
        stripped_df.join(links_df, "node")
        .join(_reply_order(links_df), "node")
        .selectExpr(
            "conv_id",
            "position",
            "place.turn",
            "role",
            "text",
            "parent.turn AS reply_to",
            "depth",
            "quote_levels",
            "coalesce(quoted_turns, array()) AS quoted_turns",
        )
    )


def format_chats(linked_df: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Format :func:`link_replies` output as training text, one row per ``conv_id`` and ``part``.

    Long conversations are split into parts of ``messages_per_part`` messages. ``turns`` and
    ``replies_to`` describe the messages in ``text``. A NULL role is written as ``unknown``.
    """
    message_expr = (
        "concat('<|', coalesce(role, 'unknown'), '|>\\n', text, '<|end|>') AS text"
    )
    parts_df = linked_df.groupBy(
        "conv_id", F.expr(f"position DIV {messages_per_part} AS part")
    ).agg(
        *aliased_columns(
            said=f"sort_array(collect_list(struct(position, turn, reply_to, {message_expr})))"
        )
    )
    return parts_df.selectExpr(
        "conv_id",
        "part",
        "said.turn AS turns",
        "said.reply_to AS replies_to",
        "array_join(said.text, '\\n') AS text",
    )


def _parse_lines() -> str:
    """Build a SQL expression for the quote ``level`` and ``body`` of each line of ``text``.

    The text is split on code fences, so odd-indexed segments are code and are never quotes.
    """
    markers = f"regexp_extract(line, {literal(_QUOTE_PREFIX)}, 0)"
    quoted_line = (
        f"named_struct('level', length(translate({markers}, ' \\t', '')),"
        f" 'body', substr(line, length({markers}) + 1))"
    )
    plain_line = "named_struct('level', 0, 'body', line)"
    line = (
        f"IF(i % 2 = 0 AND startswith(ltrim(line), '>'), {quoted_line}, {plain_line})"
    )
    segments = f"split('\\n' || replace(text, '\\r\\n', '\\n'), {literal(_CODE_FENCE)})"
    lines = f"transform({segments}, (part, i) -> transform(split(part, '\\n'), line -> {line}))"
    return f"flatten({lines})"


def _extract_passages(parsed_df: DataFrame, min_length: int) -> DataFrame:
    """Hash each sentence and line per quote ``level``, with its normalised length as ``weight``."""
    block = "array_join(transform(lines, line -> IF(line.level = level, line.body, '')), '\\n')"
    parts = f"array_union(split(block, {literal(_SENTENCE_END)}), split(block, '\\n'))"
    normalized = substitute("lower(part)", r"[^\p{L}\p{N}]+", "")
    return (
        parsed_df.selectExpr("*", "explode(array_distinct(lines.level)) AS level")
        .selectExpr("conv_id", "place", "level", f"{block} AS block")
        .selectExpr("* EXCEPT (block)", f"explode({parts}) AS part")
        .selectExpr("* EXCEPT (part)", f"explode(array({normalized})) AS letters")
        .selectExpr(
            "* EXCEPT (letters)",
            "xxhash64(letters) AS hash",
            "length(letters) AS weight",
        )
        .filter(F.col("weight") >= min_length)
        .selectExpr("struct(conv_id, hash) AS passage", "place", "level", "weight")
    )


def _find_quote_sources(passages_df: DataFrame) -> DataFrame:
    """Return ``parent`` and ``quoted_turns`` for each ``node`` that quotes an earlier message."""
    originals_df = (
        passages_df.filter("level = 0")
        .groupBy("passage")
        .agg(*aliased_columns(source="min(place)"))
    )
    return (
        passages_df.filter("level > 0")
        .join(materialize(originals_df), "passage")
        .filter("source < place")
        .groupBy("place.node", "level", "source")
        .agg(*aliased_columns(weight="sum(weight)"))
        .groupBy("node")
        .agg(
            *aliased_columns(
                parent="max(struct(-level, weight, source)).source",
                quoted_turns="sort_array(collect_set(source.turn))",
            )
        )
    )


def _reply_order(links_df: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``depth`` and ``position`` from an Euler tour of the reply tree.

    The tour enters a message, visits its replies and exits it. Each step points to its
    predecessor, so steps can be ranked by pointer jumping. On reaching a message, the tour has
    entered every earlier message and exited all but its ancestors, so ``position`` is half the
    sum of the entry step's rank and ``depth``.
    """
    siblings_df = find_islands(
        links_df.selectExpr(
            "struct(conv_id, parent.node AS above) AS family", "node", "place"
        ),
        "family",
        "node",
        ["place"],
    ).selectExpr(
        "node",
        "family.above",
        "stretch_no = 1 AS eldest",
        "next_start.place.node AS next",
    )
    # For message n, 3n is the entry step, 3n + 1 the exit step and 3n + 2 its reply tree node.
    steps_df = siblings_df.selectExpr("""stack(
            4,
            3 * node, IF(eldest, 3 * above, NULL), 0,
            3 * node + 1, 3 * node, 0,
            coalesce(3 * next, 3 * above + 1), 3 * node + 1, 1,
            3 * node + 2, 3 * above + 2, 0
        ) AS (node, parent, priority)""")
    steps_by_node = steps_df.filter("node IS NOT NULL").groupBy("node")
    return (
        find_roots(
            steps_by_node.agg(*aliased_columns(parent="max_by(parent, priority)"))
        )
        .groupBy(F.expr("node DIV 3 AS node"))
        .agg(
            *aliased_columns(
                depth="max(IF(node % 3 = 2, depth, NULL))",
                position="sum(IF(node % 3 = 1, 0, depth)) DIV 2",
            )
        )
    )
