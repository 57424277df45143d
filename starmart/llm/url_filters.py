"""Judge web pages by their url: fixed rules first, then path templates learned from labelled pages.

Urls form a tree per host.  Level by level, a path segment stays literal if it takes
a fair share of its parent's pages or if its labelled pages differ significantly from
those beside it, whatever its size.  All others become the wildcard ``*``.
Templates of a host share their evidence as long as each does not differ significantly
from all those it joins.  A template is blocked if its share of good pages, smoothed
towards the share of all pages, is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import small_or_plain, staged

#: A segment stays literal from this share of its parent's pages, and from this many pages.
LITERAL_SHARE, LITERAL_PAGES = 0.02, 20
#: Fewer labelled pages than this never differ significantly from others.
LEAST_LABELS = 3
#: Levels of the tree; all segments beyond form one last segment.
MAX_DEPTH = 6
#: Standard errors by which two branches must differ to stay apart.
DIFFERENCE = 1.96
#: Pages of average quality added to each template, and the least share of good pages.
PRIOR_PAGES, MIN_PURITY = 10, 0.5

#: Decimals of the share of good pages by which templates are ordered; equal ones count as one.
SHARE_DECIMALS = 3

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _SMALL), F.regexp_extract(url, _URL, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and all
    subdomains, if the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), len(r.partition("/")[0]))):  # the longest is tried first
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def path_templates(pages: DataFrame) -> DataFrame:
    """Replace ``path`` by ``template`` in a table that has host, path, good (null without a label) and any other columns."""
    segments = F.split(F.col("path"), "/")
    tail = F.array_join(F.slice("_parts", MAX_DEPTH + 1, F.greatest(F.size("_parts") - MAX_DEPTH, F.lit(1))), "/")
    folded = F.when(F.size("_parts") > MAX_DEPTH, F.concat(F.slice("_parts", 1, MAX_DEPTH), F.array(tail))).otherwise(F.col("_parts"))
    rows = pages.withColumn("_parts", segments).withColumn("_parts", folded).withColumn("template", F.lit("")).drop("path")
    is_good = F.col("good").cast("int")
    deepest, usual = rows.agg(F.max(F.size("_parts")), F.coalesce(F.avg(is_good), F.lit(1.0))).first()
    for level in range(1, deepest or 0):  # the part before the first slash is empty
        segment = F.get("_parts", F.lit(level))
        there = rows.withColumn("_segment", segment).where("_segment is not null")
        counts = staged(there.groupBy("host", "template", "_segment").agg(F.count("*").alias("_pages"), F.count("good").alias("_n"), F.coalesce(F.sum(is_good), F.lit(0)).alias("_good")), "url-branches")
        parents = counts.groupBy("host", "template").agg(F.sum("_pages").alias("_all"), F.sum("_n").alias("_all_n"), F.sum("_good").alias("_all_good"))
        large = (F.col("_pages") >= LITERAL_PAGES) & (F.col("_pages") >= LITERAL_SHARE * F.col("_all"))
        n_beside = F.col("_all_n") - F.col("_n")
        beside = _smoothed(F.col("_all_good") - F.col("_good"), n_beside, F.lit(usual))
        unlike = (F.col("_n") >= LEAST_LABELS) & _apart(_smoothed(F.col("_good"), F.col("_n"), beside), F.col("_n"), beside, n_beside)
        candidates = counts.where((F.col("_pages") >= LITERAL_PAGES) | (F.col("_n") >= LEAST_LABELS))
        literal = candidates.join(parents, ["host", "template"]).where(large | unlike)
        literal = small_or_plain(staged(literal.select("host", "template", "_segment", F.lit(True).alias("_literal")), "literal-branches"))
        branch = F.when(F.col("_segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.when(F.col("_literal"), F.col("_segment")).otherwise("*")))
        rows = rows.withColumn("_segment", segment).join(literal, ["host", "template", "_segment"], "left")
        rows = staged(rows.withColumn("template", F.concat("template", branch)).drop("_segment", "_literal"), "url-templates")
    return rows.drop("_parts")


def _smoothed(good: Column, n: Column, usual: Column) -> Column:
    """The share of good pages among ``n``, with PRIOR_PAGES pages of the usual share added."""
    return (good + PRIOR_PAGES * usual) / (n + PRIOR_PAGES)


def _apart(share: Column, n: Column, other: Column, n_other: Column) -> Column:
    """Whether two smoothed shares differ significantly."""
    variance = lambda p, pages: p * (1 - p) / (pages + PRIOR_PAGES)
    return F.abs(share - other) > DIFFERENCE * F.sqrt(variance(share, n) + variance(other, n_other))


def _branches(levels: Column, usual: Column) -> Column:
    """Pool ``levels`` (level, n, n_good), from the worst up, until one differs from the whole pool; it starts the next."""
    share = lambda x: _smoothed(x["n_good"], x["n"], usual)

    def add(pools: Column, x: Column) -> Column:
        pool = F.element_at(pools, -1)
        joined = F.struct(pool["level"].alias("level"), (pool["n"] + x["n"]).alias("n"), (pool["n_good"] + x["n_good"]).alias("n_good"))
        apart = _apart(share(pool), pool["n"], share(x), x["n"])
        return F.when(apart, F.concat(pools, F.array(x))).otherwise(F.concat(F.slice(pools, 1, F.size(pools) - 1), F.array(joined)))

    return F.aggregate(F.slice(levels, 2, F.size(levels)), F.slice(levels, 1, 1), add)


def judge_templates(labelled: DataFrame) -> DataFrame:
    """(host, template, purity, verdict) from rows (host, template, good), where a null ``good`` is no label.

    A template whose own labels differ significantly from its branch keeps its own purity.
    """
    counts = staged(labelled.groupBy("host", "template").agg(F.count("good").alias("n"), F.sum(F.col("good").cast("int")).alias("n_good")).fillna(0), "template-labels")
    usual = counts.agg(F.coalesce(F.sum("n_good") / F.sum("n"), F.lit(1.0)).alias("usual"))
    rows = counts.join(F.broadcast(usual)).withColumn("share", _smoothed(F.col("n_good"), F.col("n"), F.col("usual"))).withColumn("level", F.round("share", SHARE_DECIMALS))
    levels = rows.groupBy("host", "usual", "level").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good"))
    hosts = levels.groupBy("host", "usual").agg(F.sort_array(F.collect_list(F.struct("level", "n", "n_good"))).alias("levels"))
    hosts = small_or_plain(staged(hosts.select("host", _branches(F.col("levels"), F.col("usual")).alias("branches")), "url-evidence"))
    merged = rows.join(hosts, "host").withColumn("branch", F.element_at(F.filter("branches", lambda b: b["level"] <= F.col("level")), -1))
    pooled = _smoothed(F.col("branch.n_good"), F.col("branch.n"), F.col("usual"))
    own = _apart(_smoothed(F.col("n_good"), F.col("n"), pooled), F.col("n"), pooled, F.col("branch.n"))
    judged = merged.select("host", "template", F.when(own, F.col("share")).otherwise(pooled).alias("purity"))
    return judged.withColumn("verdict", F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity for every row of ``pages`` (page_id, url).

    ``labels`` has page_id and a boolean ``good``; a page with several labels is good if
    none is bad, pages without one only follow their template.  Pages with a null
    or unreadable url share the empty host and path.
    """
    host, path = url_parts(F.col("url"))
    known = labels.where("page_id is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    rows = staged(pages.select("page_id", host.alias("host"), path.alias("path")).join(known, "page_id", "left"), "page-urls")
    rows = path_templates(rows.withColumn("_path", F.col("path")))
    judged = small_or_plain(staged(judge_templates(rows), "judged-templates"))
    rule, verdict = matching_rule(F.col("host"), F.col("_path"), rules)
    return rows.join(judged, ["host", "template"]).select(
        "page_id", "host", F.col("_path").alias("path"), rule.alias("rule"), F.coalesce(verdict, "verdict").alias("verdict"), "template", "purity"
    )
