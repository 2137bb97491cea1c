"""Allowing and blocking URLs by rules and by learned path templates, in built-in functions only.

Each host's paths form a tree, which is grown from the root. Numbers and identifiers in a segment
become placeholders. Among the branches of a node, those that few URLs take are variable, and those
whose labels cannot be told from their siblings' are alike. Both kinds merge into the wildcard
``*``, and their subtrees merge with them. A template is rejected if its labels are nearly all bad.

The tree is grown on counts per distinct path shape, and a large host is spread like any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)

from creditloom.llm.frames import ascii_lower, salted_join, sanitize_text
from creditloom.runtime import checkpointed

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b(?=[0-9]*[a-f])[0-9a-f]{12,}\b"
_RULE_SCHEMA = "struct<name: string, verdict: string>"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """How the tree is grown and judged.

    A branch is variable below ``min_urls``. With ``min_labels`` or more, it is like its siblings if
    their shares of bad labels are within ``max_z`` standard errors. Beyond ``max_depth``, a subtree
    without a bad label is one branch, ``**``, as it is allowed however it is split; all others are
    grown to their ends. A template's purity is its share of bad labels after adding
    ``prior_labels`` at the overall share, and from ``min_purity`` on it is blocked.
    """

    min_urls: int = 5
    min_labels: int = 3
    max_z: float = 2.58
    max_depth: int = 6
    prior_labels: float = 2.0
    min_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    label_col: str = "is_bad",
) -> DataFrame:
    """For every row its id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``label_col`` is true for pages known to be bad, false for good ones and null for the rest, such
    as URLs yet to be fetched. The longest fitting rule decides, on a tie the one with the longer
    host and then a blocking one. Otherwise the template decides; one without labels is allowed.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path runs on to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. URLs are
    read whole. Repeated rows count each time and come back repeated, null ids stay, other columns
    are ignored, and an empty table gives no rows.
    """
    url = sanitize_text(url_col)
    urls = checkpointed(
        pages.select(
            col(id_col).alias("id"),
            ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
            col(label_col).cast("boolean").alias("is_bad"),
        ).withColumn(
            "route", struct("host", _normalise_path_segments().alias("segments"))
        )
    )
    judged = salted_join(urls, _classify_routes(urls, settings), "route")
    learned = when(col("is_rejected"), BLOCK).otherwise(ALLOW)
    return judged.withColumn("rule", _longest_matching_rule(rules)).select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", learned).alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    dotted = concat(lit("."), "host")
    fitting = [
        when(
            dotted.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(_RULE_SCHEMA),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    return coalesce(*fitting, lit(None).cast(_RULE_SCHEMA))


def _normalise_path_segments() -> Column:
    """The path's segments, with placeholders for identifiers and numbers."""
    shaped = replace("path", lit("*"), lit("%2A"))
    shaped = regexp_replace(
        regexp_replace(shaped, _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(split(shaped, "/"), "")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _classify_routes(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Each distinct ``route`` with its ``template``, that one's ``purity`` and ``is_rejected``."""
    routes = checkpointed(
        urls.groupBy("route")
        .agg(
            F.count("*").alias("urls"),
            F.count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        .withColumn("node", struct("route.host", lit("").alias("template")))
        .withColumn("depth", lit(0))
    )
    deepest, overall_share = routes.agg(
        F.max(size("route.segments")), try_divide(F.sum("bad"), F.sum("labelled"))
    ).first()
    for _ in range(min(deepest or 0, settings.max_depth)):
        routes = checkpointed(_descend(routes, settings))
    if (deepest or 0) > settings.max_depth:
        routes = _descend_to_leaves(routes, settings)

    prior = settings.prior_labels
    purity = (F.sum("bad") + prior * (overall_share or 0.0)) / (
        F.sum("labelled") + prior
    )
    is_rejected = (F.sum("bad") > 0) & (purity >= settings.min_purity)
    templates = routes.groupBy("node").agg(
        purity.alias("purity"), is_rejected.alias("is_rejected")
    )
    return salted_join(routes, templates, "node").select(
        "route", "node.template", "purity", "is_rejected"
    )


def _descend_to_leaves(routes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Finish the tree in one pass per fork, each over just the routes that still go on."""
    goes_on = col("depth") < size("route.segments")
    ended = routes.filter(~goes_on)
    while not (going_on := routes.filter(goes_on)).isEmpty():
        routes = checkpointed(_skip_common_prefix(going_on, settings))
        routes = checkpointed(_descend(routes, settings))
        ended = ended.unionByName(routes.filter(~goes_on))
    return ended


def _skip_common_prefix(routes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Take at once all steps from each ``node`` that need no comparison of branches.

    These are the segments that all its routes share, or the whole rest if it has no bad label or
    too few URLs for any branch to be named.
    """
    rest = F.slice("route.segments", col("depth") + 1, size("route.segments"))
    agreed = zip_with(
        F.min(rest), F.max(rest), lambda first, last: first.eqNullSafe(last)
    )
    shared = array_position(array_append(agreed, False), False).cast("int") - 1
    nodes = routes.groupBy("node").agg(*_sum_counts("all_"), shared.alias("shared"))
    is_clean = col("all_bad") == 0
    is_rare = col("all_urls") < settings.min_urls
    count = when(is_clean | is_rare, size(rest)).otherwise(col("shared"))
    steps = (
        when(is_clean, array(lit("**")))
        .when(is_rare | lit(settings.min_labels <= 0), array_repeat(lit("*"), count))
        .otherwise(F.slice(rest, 1, count))
    )
    return _advance_routes(salted_join(routes, nodes, "node"), steps, count)


def _advance_routes(routes: DataFrame, steps: Column, segments: Column) -> DataFrame:
    """Add to each route's template the ``steps`` that stand for so many ``segments``."""
    deeper = col("node").withField("template", concat_ws("/", "node.template", steps))
    depth = col("depth") + segments
    return routes.select(
        "route", *_COUNT_COLUMNS, deeper.alias("node"), depth.alias("depth")
    )


def _descend(routes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Move each route that goes on from its ``node`` to a named branch or to the wildcard."""
    segment = get("route.segments", col("depth"))
    routes = routes.withColumn("branch", struct("node", segment.alias("segment")))
    going_on = routes.filter(segment.isNotNull())
    branches = checkpointed(going_on.groupBy("node", "branch").agg(*_sum_counts()))
    nodes = branches.groupBy("node").agg(*_sum_counts("all_"))
    named = (
        salted_join(branches.filter(col("urls") >= settings.min_urls), nodes, "node")
        .filter(~_is_similar_to_siblings(settings))
        .select("branch", col("branch.segment").alias("name"))
    )
    step = when(segment.isNotNull(), coalesce("name", lit("*")))
    return _advance_routes(salted_join(routes, named, "branch", "left"), step, lit(1))


def _is_similar_to_siblings(settings: TemplateSettings) -> Column:
    """The pooled z-test for two proportions, between a branch and the rest of its node."""
    own, bad, total, all_bad = (
        col(name).cast("double")
        for name in ("labelled", "bad", "all_labelled", "all_bad")
    )
    gap = total * (bad * total - all_bad * own) ** 2
    noise = own * (total - own) * all_bad * (total - all_bad)
    return (least(own, total - own) >= settings.min_labels) & (
        gap <= settings.max_z**2 * noise
    )
