"""URL filtering by rules that also reach a page's aliases.

The longest rule that fits a URL decides. A page no rule fits takes the decision
of the addresses it is known under: redirects, canonical links and standard
address forms link URLs into groups of aliases, found as connected components.
Within a group an explicit allow outranks a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.tables import read, saved

# verdict, host (with its subdomains), start of the path
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"(?i)^(?:utm_[^=]*|gclid|gbraid|wbraid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(?:=|$)"
CANONICAL = r'(?is)<link\b[^>]*\brel\s*=\s*["\']?canonical\b[^>]*>'
REFRESH = r'(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["\']?refresh\b[^>]*>'


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or for NULL."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def standard_address(url: Column) -> Column:
    """The address most sites redirect to: https, no ``www.`` or ``m.``, no tracking parameters or fragment, no closing slash or ``.html``."""
    site = F.regexp_replace(host(url), r"^(?:www|m)\.(?=.*\.)", "")
    page = F.regexp_replace(path(url), r"(?:/|\.html?|/index\.html?)$", "")
    asked = F.filter(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise("")
    return F.when(host(url) != "", F.concat(F.lit("https://"), site, F.when(page == "", "/").otherwise(page), query))


def resolved(link: Column, url: Column) -> Column:
    """The full address of a page's ``link``, which may be relative to the page's ``url``; NULL if it leads to no other page."""
    scheme, site = F.regexp_extract(url, r"^([^/?#]*?)://", 1), F.regexp_extract(url, r"^([^/?#]*?://[^/?#]*)", 1)
    page = F.when(path(url) == "", "/").otherwise(path(url))
    start = F.regexp_extract(link, r"^[^?#]*", 0)
    rest = F.substr(link, F.length(start) + 1)
    whole = F.when(F.startswith(start, F.lit("/")), start).when(start == "", page).otherwise(
        F.concat(F.regexp_extract(page, r"(?s)^.*/", 0), start))

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    # The path's dots are steps; one at the end leads to a folder.
    parts = F.split(F.regexp_replace(F.substr(whole, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    there = F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"))
    return (F.when((link == "") | F.startswith(link, F.lit("#")), None)
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(F.contains(link, F.lit("://")), link))
            .when(site == "", None)
            .when(F.startswith(link, F.lit("//")), F.concat(scheme, F.lit(":"), link))
            .otherwise(F.concat(site, there, rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``url``, ``alias`` of pages (``url``, ``html``): canonical link, refresh redirect and standard address."""
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), r'(?i)\bhref\s*=\s*["\']?([^"\'\s>]+)', 1)
    redirect = F.regexp_extract(F.regexp_extract("html", REFRESH, 0), r'(?i)\burl\s*=\s*["\']?([^"\'\s>]+)', 1)
    full = lambda link: resolved(F.replace(link, F.lit("&amp;"), F.lit("&")), F.col("url"))
    aliases = F.array(standard_address(F.col("url")), full(canonical), full(redirect))
    return pages.select("url", F.explode(aliases).alias("alias")).filter(F.col("alias").contains("://"))


def fitting_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` with its ``decision`` to rows with ``url``; NULL where none fits.

    A rule fits its host and all subdomains when the path starts with the rule's.
    The longest rule wins; of equally long ones the longer host. Rules are first
    looked up once per distinct host, by the host's dot-separated endings.
    """
    urls = urls.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("ending"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "verdict", F.col("path").alias("start")).alias("option"))
    per_host = (urls.select("host").distinct().select("host", F.explode(endings).alias("ending"))
                .join(rules, "ending").groupBy("host").agg(F.collect_list("option").alias("options")))
    best = F.array_max(F.filter("options", lambda o: F.startswith("path", o["start"])))
    return (urls.join(per_host, "host", "left").withColumn("best", best)
            .withColumn("rule", F.col("best.rule")).withColumn("decision", F.col("best.verdict")).drop("options", "best"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is the fitting rule's; else ``allow`` if any alias is allowed by a
    rule, ``block`` if any is blocked by one, and ``allow`` for all others. A NULL or
    malformed URL has no rule and no alias. Repeated rows are judged alike.
    """
    groups = connected_components(links)
    known = fitting_rule(groups.withColumnRenamed("node", "url"), rules).filter("decision is not null")
    by_group = saved(known.groupBy("component").agg(F.min("decision").alias("inherited")), "alias-decisions")
    inherited = groups.join(by_group, "component").select(F.col("node").alias("url"), "inherited")
    return (fitting_rule(pages.select("page_id", "url"), rules).join(inherited, "url", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("decision", "inherited", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per stored page under the standing rules."""
    pages = read(spark, folder, "pages")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge(pages, rules, page_links(pages))
