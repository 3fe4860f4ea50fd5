"""Cluster feeds whose schemas are similar enough to share one wide table."""

from pyspark.sql import DataFrame

from jsonquay.functions.json_values import members
from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.graph import connected_components
from jsonquay.operators.records import LINES, parse_records
from jsonquay.scratch import materialize

_WIDEST_PAIRED = 100


def group_feeds(lines: DataFrame, overlap_percent: int = 70) -> DataFrame:
    """Return each feed's frequent field count, group id (the minimum feed) and group size.

    A field is frequent if it appears in at least half of the feed's records. Two feeds are linked
    if the Jaccard similarity of their frequent fields is at least ``overlap_percent``. Groups are
    the connected components of those links.
    """
    feeds = materialize(_frequent_members(lines))
    # Deduplicate identical schemas so each is compared once, represented by its minimum feed.
    schemas = materialize(
        feeds.filter("array_size(names) > 0")
        .groupBy("names")
        .agg(*aliased_columns(node="min(feed)"))
    )
    components = connected_components(_link_similar_schemas(schemas, overlap_percent))
    grouped = materialize(
        feeds.join(schemas, "names", "left")
        .join(components, "node", "left")
        .selectExpr(
            "feed",
            "array_size(names) AS usual_members",
            "coalesce(component, node, feed) AS group_feed",
        )
    )
    group_sizes = grouped.groupBy("group_feed").agg(
        *aliased_columns(group_size="count(*)")
    )
    return grouped.join(group_sizes, "group_feed").select(
        *grouped.columns, "group_size"
    )


def _frequent_members(lines: DataFrame) -> DataFrame:
    """Return each feed's frequent field ``names``, ordered with the rarest across feeds first.

    A feed's frequent field count is at most twice its average number of fields per record.
    """
    records = parse_records(lines.filter("feed IS NOT NULL"), LINES, whole=True)
    # Append a NULL name as a sentinel to count the total records per feed.
    names_expr = f"array_append(map_keys({members('record')}), NULL)"
    counts = materialize(
        records.selectExpr("feed", f"explode({names_expr}) AS name")
        .groupBy("feed", "name")
        .agg(*aliased_columns(records="count(*)"))
    )
    totals = counts.filter("name IS NULL").selectExpr("feed", "records AS total")
    frequent = counts.join(totals, "feed").filter("2 * records >= total")
    feed_counts = counts.groupBy("name").agg(*aliased_columns(feeds="count(*)"))
    sort_expr = "sort_array(collect_list(IF(name IS NULL, NULL, struct(feeds, name))))"
    return (
        frequent.join(feed_counts, "name", "left")
        .groupBy("feed")
        .agg(*aliased_columns(names=f"{sort_expr}.name"))
    )


def _link_similar_schemas(schemas: DataFrame, percent: int) -> DataFrame:
    """Return a subset of the schema similarity edges that preserves the connected components.

    In each bucket, schemas are first compared with a pivot, the smallest schema. Those that match
    are connected through it, so only pairs involving an unmatched schema are compared further,
    each in one direction.
    """
    buckets = materialize(_prefix_filter_buckets(schemas, percent))
    pivots = buckets.groupBy("bucket").agg(
        *aliased_columns(b="min(struct(width, a)).a")
    )
    with_pivot = buckets.join(pivots, "bucket").filter("a != b")
    pivot_edges = materialize(_linked(with_pivot, schemas, percent))
    flagged = with_pivot.join(
        pivot_edges.selectExpr("*", "true AS settled"), ["a", "b"], "left"
    )
    unmatched = flagged.filter("settled IS NULL").drop("b", "settled")
    right = flagged.selectExpr(
        "bucket", "a AS b", "width AS b_width", "reach AS b_reach", "settled"
    )
    positional_filter = (
        f"{100 + percent} * least(reach, b_reach) >= {percent} * (width + b_width)"
    )
    candidates = unmatched.join(right, "bucket").filter(
        f"(settled OR a < b) AND {positional_filter}"
    )
    return pivot_edges.union(_linked(candidates, schemas, percent))


def _prefix_filter_buckets(schemas: DataFrame, percent: int) -> DataFrame:
    """Assign each schema ``a`` to every ``bucket`` that may hold a match (prefix filtering).

    The first two names that similar schemas share fall in a short rarest-first prefix of both, so
    buckets are keyed by pairs of prefix names. Very wide schemas would generate too many pairs and
    are keyed by single names instead. ``reach`` is an upper bound on the number of names ``a`` can
    share, assuming the bucket key holds the first shared ones.
    """
    max_unshared = f"int(width * {100 - percent} DIV 100)"
    prefixes = schemas.selectExpr(
        "node AS a", "names", "bigint(size(names)) AS width"
    ).selectExpr(
        "*", f"posexplode(slice(names, 1, {max_unshared} + 1)) AS (place, name)"
    )
    # Schemas that share only one name have no pair to use as a join key.
    single_buckets = prefixes.filter(
        f"width > {_WIDEST_PAIRED} OR width * {percent} <= 100"
    ).selectExpr("a", "width", "xxhash64(name) AS bucket", "width - place AS reach")
    second_name_expr = f"posexplode(slice(names, place + 2, {max_unshared} + 1 - place)) AS (gap, second)"
    pair_buckets = (
        prefixes.filter(f"width * {percent} <= {100 * _WIDEST_PAIRED}")
        .selectExpr("*", second_name_expr)
        .selectExpr("a", "width", "xxhash64(name, second)", "width - place - gap")
    )
    return single_buckets.union(pair_buckets)


def _linked(candidates: DataFrame, schemas: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (``a``, ``b``) pairs whose Jaccard similarity is at least ``percent``."""
    overlap = "array_size(array_intersect(a_names, b_names))"
    return (
        candidates.select("a", "b")
        .distinct()
        .join(schemas.selectExpr("node AS a", "names AS a_names"), "a")
        .join(schemas.selectExpr("node AS b", "names AS b_names"), "b")
        .filter(
            f"100 * {overlap} >= {percent} * array_size(array_union(a_names, b_names))"
        )
        .select("a", "b")
    )
