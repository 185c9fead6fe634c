"""URL classification in Spark SQL using allow/block rules, falling back to the label purity of the path template.

The paths of each host form a tree, which is generalised top-down, one level at a time:

- Numbers and ids within a segment are replaced by the wildcards ``{n}`` and ``{id}``.
- A branch keeps its name only if it has enough pages and its fraction of good labels differs significantly from that
  of its siblings. All other branches are merged, along with their subtrees, into the wildcard branch ``*``.
- The purity of a node is its fraction of good labels, smoothed towards the purity of its parent. Host purity is
  smoothed towards the fraction for the whole crawl.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logweir.functions.sql import exprs, quoted, with_exprs
from logweir.llm.columns import ColumnPacker
from logweir.operators.joins import lookup_join
from logweir.session import materialize

_URL_PARTS_PATTERN = quoted("://([^/?#]*)([^?#]*)")
# Matches hashes, UUIDs and session ids: a long run of hexadecimal digits and hyphens.
_HEX_ID_PATTERN = quoted("[0-9a-fA-F][0-9a-fA-F-]{15,}")
_SUM_EXPRS = ("sum(pages) AS pages", "sum(labelled) AS labelled", "sum(good) AS good")
# Pearson's chi-square for the 2x2 contingency table: branch vs. sibling baseline (`norm`), by good vs. bad label.
_CHI_SQUARE = """try_divide(
    (labelled + norm.labelled) * pow(good * norm.labelled - labelled * norm.good, 2),
    labelled * norm.labelled * (good + norm.good) * (labelled - good + norm.labelled - norm.good))"""


@dataclass(frozen=True)
class UrlTreeConfig:
    """Thresholds for merging branches and blocking templates."""

    min_pages: int = 5
    """Segments with fewer pages under their parent are treated as variable, e.g. article titles."""
    min_chi_square: float = 6.63
    """Critical value at which a branch differs from its siblings; the default is the 1% significance level."""
    prior_labels: float = 5.0
    """Smoothing weight of the parent's purity, as a pseudo-count of labels."""
    min_purity: float = 0.5
    max_depth: int = 8
    """Maximum number of segments; the last one holds the remainder of a deeper path."""


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    label_col: str = "good",
    config: UrlTreeConfig = UrlTreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to each row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches by path prefix on its host and all
    subdomains, and the longest match takes precedence. An unmatched URL is blocked if its template's purity is below
    ``min_purity``. The boolean column ``label_col`` is true for good pages, false for bad ones and null if unknown.

    A null ``url``, or one without ``://``, has an empty host and path. Without any labels, all templates are allowed.
    Duplicate rows are counted separately. Other columns pass through unless named like one of the new columns.
    """
    if not set(rules.values()) <= {"allow", "block"} or not all(
        "/" in rule for rule in rules
    ):
        raise ValueError("A rule maps host/path to allow or block.")
    packer = ColumnPacker(pages, "url", label_col)
    urls = with_exprs(
        packer.rows,
        _good=label_col,
        host=f"translate(regexp_extract(nvl(url, ''), {_URL_PARTS_PATTERN}, 1), "
        f"'{string.ascii_uppercase}', '{string.ascii_lowercase}')",
        path=f"regexp_extract(nvl(url, ''), {_URL_PARTS_PATTERN}, 2)",
    )
    masked_path_expr = f"regexp_replace(regexp_replace(path, {_HEX_ID_PATTERN}, '{{id}}'), '[0-9]+', '{{n}}')"
    urls = with_exprs(
        urls, shape=f"trim(BOTH '/' FROM regexp_replace({masked_path_expr}, '/+', '/'))"
    )

    count_exprs = exprs(
        "count(*) AS pages", "count(_good) AS labelled", "count_if(_good) AS good"
    )
    templates = _learn_url_templates(
        materialize(urls.groupBy("host", "shape").agg(*count_exprs)), config
    )
    enriched = with_exprs(
        lookup_join(urls, templates, ["host", "shape"]), rule=_match_longest_rule(rules)
    )
    rule_clauses = " ".join(
        f"WHEN rule = {quoted(rule)} THEN '{verdict}'"
        for rule, verdict in rules.items()
    )
    verdict_expr = f"CASE {rule_clauses} WHEN purity < {config.min_purity}D THEN 'block' ELSE 'allow' END"
    return packer.unpack(
        with_exprs(enriched, verdict=verdict_expr),
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "purity",
    )


def _match_longest_rule(rules: Mapping[str, str]) -> str:
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"))):
        host, slash, path = rule.partition("/")
        condition = f"endswith('.' || host, {quoted('.' + host)}) AND startswith(path, {quoted(slash + path)})"
        match_exprs.append(f"if({condition}, {quoted(rule)}, NULL)")
    return f"coalesce({', '.join([*match_exprs, 'string(NULL)'])})"


def _learn_url_templates(shapes: DataFrame, config: UrlTreeConfig) -> DataFrame:
    """Derive ``(host, shape, template, purity)`` from per-shape counts. A shape is a path with wildcards applied."""
    shapes = with_exprs(
        shapes, rest=f"array_remove(split(shape, '/', {config.max_depth}), '')"
    )
    global_purity, depth = shapes.selectExpr(
        "(nvl(sum(good), 0) + 1) / (nvl(sum(labelled), 0) + 1)",
        "nvl(max(size(rest)), 0)",
    ).first()
    host_counts = shapes.groupBy("host").agg(*exprs(*_SUM_EXPRS))
    roots = materialize(
        host_counts.selectExpr(
            "host", f"{_smoothed_purity(f'{global_purity}D', config)} AS purity"
        )
    )
    level = materialize(with_exprs(lookup_join(shapes, roots, "host"), template="''"))
    completed = level.filter("size(rest) = 0")
    for _ in range(depth):
        level = materialize(_descend_one_level(level.filter("size(rest) > 0"), config))
        completed = completed.unionByName(level.filter("size(rest) = 0"))
    return completed.selectExpr(
        "host", "shape", "if(template = '', '/', template) AS template", "purity"
    )


def _smoothed_purity(prior: str, config: UrlTreeConfig) -> str:
    return f"(good + {config.prior_labels}D * {prior}) / (labelled + {config.prior_labels}D)"


def _descend_one_level(shapes: DataFrame, config: UrlTreeConfig) -> DataFrame:
    """Advance each shape from its ``template`` to the child node matching the first segment in ``rest``."""
    parent_keys = ["host", "template"]
    shapes = with_exprs(shapes, segment="rest[0]")
    branches = materialize(
        shapes.groupBy(*parent_keys, "purity", "segment").agg(*exprs(*_SUM_EXPRS))
    )
    # Pool siblings above and below the purity threshold separately, and use the larger pool as the baseline.
    # Otherwise one large low-purity branch would make all the high-purity ones look significant.
    is_pure = f"good >= {config.min_purity}D * labelled"
    pool_exprs = [
        f"struct(sum(if({condition}, labelled, 0D)) AS labelled, sum(if({condition}, good, 0D)) AS good)"
        for condition in (is_pure, f"NOT {is_pure}")
    ]
    baselines = branches.groupBy(*parent_keys).agg(
        *exprs(f"greatest({', '.join(pool_exprs)}) AS norm")
    )
    is_significant = (
        f"pages >= {config.min_pages} AND {_CHI_SQUARE} >= {config.min_chi_square}D"
    )
    assigned = with_exprs(
        lookup_join(branches, baselines, parent_keys),
        child=f"if({is_significant}, segment, '*')",
    )
    merged = assigned.groupBy(*parent_keys, "purity", "child").agg(*exprs(*_SUM_EXPRS))
    children = materialize(
        merged.selectExpr(
            *parent_keys, "child", f"{_smoothed_purity('purity', config)} AS purity"
        )
    )

    named_children = children.filter("child != '*'").toDF(
        *parent_keys, "segment", "own_purity"
    )
    wildcard_children = (
        children.filter("child = '*'")
        .drop("child")
        .toDF(*parent_keys, "wildcard_purity")
    )
    return with_exprs(
        lookup_join(
            lookup_join(shapes, named_children, [*parent_keys, "segment"]),
            wildcard_children,
            parent_keys,
        ),
        template="template || '/' || if(own_purity IS NULL, '*', segment)",
        purity="nvl(own_purity, wildcard_purity)",
        rest="slice(rest, 2, size(rest))",
    ).drop("segment", "own_purity", "wildcard_purity")
