"""Filter URLs with allow and block rules, and propagate blocks to the aliases of blocked pages.

Redirects and canonical links mark two URLs as the same resource. They form an alias graph, and a block propagates
to its entire connected component. An explicit allow takes precedence: such a URL is never blocked and does not
propagate blocks, so a portal that many dead pages redirect to does not merge them into one component.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import urls
from eventlens.llm.columns import complex_literal
from eventlens.llm.components import find_connected_components
from eventlens.llm.frames import prepare_lookup_table
from eventlens.storage.scratch import materialize


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Read large rule sets from a file with the same schema instead."""
    rules_array = complex_literal(
        [rule._asdict() for rule in rules],
        "array<struct<verdict:string,host:string,path:string>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_via`` for every row of ``pages``.

    The longest `Rule` matching a ``url`` applies. Ties go to allow rules, then to the lexicographically last name.
    If no rule matches, a URL is blocked when one of its aliases is, and ``blocked_via`` is the lexicographically
    first such alias. Aliases come from the canonical link and the refresh tag in ``html``, from address
    canonicalization (see `urls.canonicalize_address`), and from ``redirects`` (``url``, ``location``), such as a
    crawler log.

    A URL that is null or has no ``://`` has an empty host and path and no aliases. Null or empty HTML and
    locations add no alias. Duplicate rows are preserved, and empty input produces an empty result.
    """
    rule_index = _RuleIndex(rules)
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    links = F.array(urls.extract_canonical_link(html), urls.extract_refresh_link(html))
    parsed_df = materialize(
        pages.select(
            "page_id",
            urls.host(url).alias("host"),
            urls.path(url).alias("path"),
            urls.address(url).alias("address"),
            F.transform(
                F.array_compact(links), lambda link: urls.resolve_link(url, link)
            ).alias("targets"),
        )
    )
    edges = parsed_df.select(
        F.col("address").alias("source"), F.explode_outer("targets").alias("target")
    )
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                urls.address(url),
                urls.resolve_link(url, F.col("location").cast("string")),
            )
        )

    decisions_df = rule_index.decide(parsed_df, "address")
    # URLs that match a rule directly need no alias lookup, so they skip the shuffle.
    unmatched_df = decisions_df.filter(F.isnull("decision")).join(
        _find_blocked_aliases(edges, rule_index), "address", "left"
    )
    result_df = unmatched_df.unionByName(
        decisions_df.filter(F.isnotnull("decision")), allowMissingColumns=True
    )
    verdict = F.coalesce(
        "decision.verdict", F.when(F.isnull("blocked_via"), "allow").otherwise("block")
    )
    return result_df.select(
        "page_id",
        "host",
        "path",
        "decision.rule",
        verdict.alias("verdict"),
        "blocked_via",
    )


class _RuleIndex:
    """Rules indexed by host. Matching a URL takes one host suffix lookup per distinct rule host depth."""

    def __init__(self, rules: DataFrame):
        host = urls.host(F.concat(F.lit("://"), "host"))
        path = F.col("path")
        verdict = F.col("verdict")
        rule_name = F.concat(host, path)
        entry = F.struct(
            F.length(rule_name),
            verdict == "allow",
            rule_name.alias("rule"),
            verdict,
            path,
        )
        is_valid = verdict.isin("allow", "block") & (host != "") & path.isNotNull()
        depth = F.size(F.split(host, r"\."))
        depths, invalid_count = rules.agg(
            F.collect_set(depth), F.count_if(~is_valid.eqNullSafe(True))
        ).first()
        if invalid_count:
            raise ValueError(
                "every rule needs a host, a path and the verdict allow or block"
            )
        self._depths = sorted(depths) or [1]
        self._by_host = prepare_lookup_table(
            rules.groupBy(host.alias("ending")).agg(
                F.collect_set(entry).alias("entries")
            )
        )

    def decide(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add a ``decision`` struct (``rule``, ``verdict``) for ``address_col``, or null if no rule matches."""
        host, path = (
            F.regexp_extract(address_col, r"^([^/?]*)([^?]*)", group)
            for group in (1, 2)
        )
        best_match = F.array_max(
            F.filter("entries", lambda entry: path.startswith(entry.path))
        )
        df = df.withColumn("decision", F.lit(None))
        for depth in self._depths:
            df = df.join(
                self._by_host,
                F.substring_index(host, ".", -depth) == F.col("ending"),
                "left",
            )
            df = df.withColumn("decision", F.greatest("decision", best_match)).drop(
                "ending", "entries"
            )
        return df


def _find_blocked_aliases(edges: DataFrame, rule_index: _RuleIndex) -> DataFrame:
    """Return each ``address`` whose component contains a blocked address, with the smallest one as ``blocked_via``."""
    source = F.col("source")
    target = F.col("target")
    verdict = F.col("decision.verdict")
    pairs = F.stack(
        F.lit(3),
        source,
        target,
        source,
        urls.canonicalize_address(source),
        target,
        urls.canonicalize_address(target),
    )
    edges = edges.select(pairs.alias("source", "target")).filter(source != target)
    for endpoint_col in edges.columns:
        edges = rule_index.decide(edges, endpoint_col).filter(
            ~verdict.eqNullSafe("allow")
        )
    components = find_connected_components(edges)
    blocked_nodes = rule_index.decide(components, "node").filter(verdict == "block")
    blocked_components = materialize(
        blocked_nodes.groupBy("component").agg(F.min("node").alias("blocked_via"))
    )
    return components.join(blocked_components, "component").select(
        F.col("node").alias("address"), "blocked_via"
    )
