"""Judge page urls by allow and block rules, and hosts without a rule by the links between hosts.

Trust flows from hosts that rules allow to the hosts they link to. Distrust flows the other way, from
blocked hosts to the hosts that link to them. Both are personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import lower_ascii

#: (verdict, rule): a host with all its subdomains, and the beginning of the path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

#: Rows of the graph of hosts, or of its ranks, in one part.
ROWS_A_PART = 1_000_000


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.coalesce(lower_ascii(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or NULL. ``rules`` is a short policy list."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        of_host, slash, rest = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + rest)
        found.insert(-1, F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Distinct ``(source, target)`` hosts of the absolute links in pages; links within a host are left out."""
    link = r"(?i)\b(?:href|src)\s*=\s*[\"']?\s*((?:https?:)?//[^\"'\s>]+)"
    target = F.explode(F.array_distinct(F.regexp_extract_all(html_col, F.lit(link), 1)))
    links = pages.select(url_host(F.col(url_col)).alias("source"), target.alias("link"))
    links = links.select("source", url_host(F.concat(F.lit("http:"), F.regexp_replace("link", "^(?i)https?:", ""))).alias("target"))
    return links.filter("source <> '' and target <> '' and source <> target").distinct()


def _compact(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read in as few parts as its rows need.

    Each round shuffles the graph of hosts, which is small beside the pages. Dealt over as many parts
    as those, the rounds would leave a great many files of a few bytes.
    """
    df = stored(df, name)
    return df.coalesce(df.count() // ROWS_A_PART + 1)


def host_ranks(seeds: DataFrame, links: DataFrame, rounds: int = 10, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(host, trust, distrust)`` after propagation from ``seeds`` with the same columns.

    A host shares its trust among the hosts it links to, and its distrust among those that link to it.
    Ranks only grow. Propagation ends when ``rounds`` more of it reach no new host and raise no rank
    by more than ``tolerance`` of itself, so hosts far from every seed are ranked as exactly as others.
    """
    links = _compact(links, "host-links")
    outgoing = links.groupBy("source").agg(F.count(F.lit(1)).alias("outgoing"))
    incoming = links.groupBy("target").agg(F.count(F.lit(1)).alias("incoming"))
    edges = links.join(outgoing, "source").join(incoming, "target")
    nothing = F.lit(0.0)
    forward = edges.select(F.col("source").alias("giver"), F.col("target").alias("taker"), (damping / F.col("outgoing")).alias("of_trust"), nothing.alias("of_distrust"))
    backward = edges.select("target", "source", nothing, damping / F.col("incoming"))
    shares = _compact(forward.union(backward), "host-shares")
    given = lambda rank: ((1 - damping) * F.col(rank)).alias(rank)
    ranks = seeds = _compact(seeds.select("host", given("trust"), given("distrust")), "host-seeds")
    while True:
        grown = ranks
        for _ in range(rounds):
            passed = shares.join(grown, F.col("giver") == F.col("host")).select(
                "taker", (F.col("trust") * F.col("of_trust")).alias("trust"), (F.col("distrust") * F.col("of_distrust")).alias("distrust")
            )
            both = seeds.union(passed.filter("trust > 0 or distrust > 0"))
            grown = both.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        grown = _compact(grown, "host-ranks")
        before = ranks.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        rises = lambda rank: F.col(rank) - F.coalesce(f"old_{rank}", nothing) > tolerance * F.col(rank)
        settled = grown.join(before, "host", "left").filter(rises("trust") | rises("distrust")).isEmpty()
        ranks = grown
        if settled:
            return ranks


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, trust, distrust``.

    ``rule`` is the longest rule that fits, else NULL. Without a rule the page is blocked if distrust
    makes up more than ``threshold`` of its host's trust and distrust, and else allowed; so a host
    that no link connects to a ruled one is allowed.

    A NULL url, or one without ``://``, has an empty host and path. NULL or empty html has no links.
    Repeated rows each get their row; an empty table gives no rows; other columns are not read.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = stored(
        pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
            "found", matching_rule(F.col("host"), F.col("path"), rules)
        ),
        "ruled-urls",
    )
    share = lambda verdict: F.avg((F.coalesce("found.verdict", F.lit("")) == verdict).cast("double"))
    seeds = judged.filter("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    ranks = host_ranks(seeds.filter("trust > 0 or distrust > 0"), host_links(pages, url_col, html_col)).withColumnRenamed("host", "ranked")
    known = judged.join(ranks, F.col("host") == F.col("ranked"), "left").fillna(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow"))
    return known.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust")
