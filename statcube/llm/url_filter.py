"""URL filtering by host rules and by path templates learnt from labelled pages.

Rules decide first; the longest that fits a URL wins. The rest is judged by template.

Pages are labelled by what they say: a page whose article is the text of a labelled
document has that document's label.

Each host has a tree of path segments. Values that few of the host's URLs have at their level
(ids, dates, titles) become a wildcard. A branch whose labels do not differ more from
those of its parent than chance allows is merged into the wildcard too, unless
one further down does differ. So a value can stand for good pages below one parent and for bad ones
below another. A template is a path through what remains, such as ``shop.example.org/en/*/reviews``.

A template's purity is the share of good pages among its labelled ones, smoothed towards
its host's purity, and that towards the purity of all pages. URLs of templates below the
limit are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.corpus import read, stored

# (verdict, rule): the rule is a host, which stands for its subdomains too, and the start of a path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Wildcards at the end of a template that are told apart by level; those after this level and the last branch count as one.
DEPTH = 4

# A value can have a branch if this many of its host's URLs have it at its level.
BRANCH_ROWS = 20

# Standard errors between a branch and its parent that chance explains.
DISTINCT = 3.0

# Smoothing: pages' worth of the purity above; and the least purity to pass.
PRIOR_PAGES = 5.0
MIN_PURITY = 0.5

# Character references that HTML needs in text; ``&amp;`` comes last, so that no reference is decoded twice.
REFERENCES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;|&#34;", '"'), ("&apos;|&#0?39;|&#x27;", "'"), ("&nbsp;|&#160;", " "),
              ("&amp;", "&")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to a query or fragment. Without ``://`` both are empty."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; else null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict:string,rule:string>")


def article_text(html: Column) -> Column:
    """The text of the page's article without its heading and tags; empty without an article."""
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*?)</article>", 1)
    text = F.regexp_replace(article, r"(?is)^\s*<h1\b[^>]*>.*?</h1>|<[^>]*>", "")
    for reference, character in REFERENCES:
        text = F.regexp_replace(text, reference, character)
    return text


def text_key(text: Column) -> Column:
    """Equal for texts that differ in white space alone; null for those without other characters."""
    return F.md5(F.nullif(F.regexp_replace(text, r"[\s\p{Z}\x1c-\x1f\x85]+", ""), F.lit("")))


def labelled_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``label`` of every page: 1 good, 0 bad, null if no labelled document has its text.

    A document is bad if its ``quality`` is 0 or it is ``toxic``. Of several with one text, a bad one counts.
    """
    label = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).when(F.col("quality") == 1, 1)
    known = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
             .join(labels.select("doc_id", label.alias("label")), "doc_id")
             .groupBy("text_key").agg(F.min("label").alias("label")))
    # Pages without an article match nothing; a key of their own keeps them from meeting in one task.
    key = F.coalesce(text_key(article_text(F.col("html"))), F.concat(F.lit("page "), F.xxhash64("page_id", "url")))
    return (pages.select("page_id", "url", key.alias("text_key"))
            .join(known, "text_key", "left").select("page_id", "url", "label"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, label: Column | None = None,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``template``, ``purity``, ``verdict``.

    ``label`` is a column of ``pages`` (1 good, 0 bad, null unlabelled). A null URL has an empty host and path and forms a template of its own.
    Nothing labelled at all counts as pure, so the rules alone decide then.
    """
    host, path = host_and_path(F.col(url_column))
    label = (F.lit(None) if label is None else label).cast("int")
    # Stored, since what the label is computed from can be far larger than the URLs.
    urls = stored(pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"), label.alias("label")),
                  "url_filter")
    placed = stored(_placed(urls), "url_filter")
    judged = placed.join(_purity(placed), ["host", "template"], "left").withColumn("by_rule", rule_of(F.col("host"), F.col("path"), rules))
    method = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"), "template", "purity",
                         F.coalesce("by_rule.verdict", method).alias("verdict"))


def _segments() -> Column:
    return F.filter(F.split("path", "/"), lambda s: s != "")


def _placed(urls: DataFrame) -> DataFrame:
    """``urls`` with their ``template``."""
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("label").alias("n_labelled"), F.sum("label").alias("good"))
    levels = paths.select("host", "path", "n", F.posexplode(_segments()).alias("level", "value"))
    common = levels.groupBy("host", "level", "value").agg(F.sum("n").alias("n")).filter(F.col("n") >= BRANCH_ROWS).drop("n")
    steps = _with_levels(paths, levels.drop("n").join(common, ["host", "level", "value"]), "path", _segments())
    general = stored(paths.join(steps, ["host", "path"]), "url_filter")

    # A path of the tree, as often as its URLs.
    tree = general.groupBy("host", "steps").agg(F.sum("n_labelled").alias("n_labelled"), F.sum("good").alias("good"))
    places = tree.select("host", "steps", F.posexplode(_prefixes("steps")).alias("level", "prefix"))
    kept = places.join(_branches(tree), ["host", "prefix"]).select("host", "steps", "level")
    templates = _with_levels(tree, kept, "steps", F.col("steps"), "kept_steps", levels="levels")
    shown = F.greatest(F.coalesce(F.array_max("levels") + 1, F.lit(0)), F.lit(DEPTH))
    template = F.concat("host", F.lit("/"), F.array_join(F.slice("kept_steps", F.lit(1), shown), "/"),
                        F.when(F.size("kept_steps") > shown, "/*").otherwise(""))
    named = general.select("host", "path", "steps").join(templates, ["host", "steps"]).select("host", "path", template.alias("template"))
    return urls.join(named, ["host", "path"])


def _with_levels(rows: DataFrame, found: DataFrame, key: str, steps: Column, name: str = "steps", levels: str = "found") -> DataFrame:
    """For each ``host`` and ``key``, its steps with a wildcard at all levels but those that ``found`` lists."""
    listed = found.groupBy("host", key).agg(F.collect_set("level").alias(levels))
    shown = F.transform(steps, lambda s, i: F.when(F.array_contains(F.coalesce(levels, F.array().cast("array<int>")), i), s).otherwise("*"))
    return rows.select("host", key).join(listed, ["host", key], "left").select("host", key, levels, shown.alias(name))


def _prefixes(steps: str) -> Column:
    """The first 1, 2, ... of an array of steps."""
    return F.expr(f"transform({steps}, (s, i) -> slice({steps}, 1, i + 1))")


def _branches(tree: DataFrame) -> DataFrame:
    """The beginnings of paths (``host``, ``prefix``) that keep a branch."""
    nodes = (tree.select("host", "n_labelled", "good", F.explode(F.concat(F.array(F.array().cast("array<string>")), _prefixes("steps"))).alias("prefix"))
             .groupBy("host", "prefix").agg(F.sum("n_labelled").alias("n_labelled"), F.sum("good").alias("good")).filter("n_labelled > 0"))
    parents = nodes.select("host", F.col("prefix").alias("parent"), (F.col("good") / F.col("n_labelled")).alias("mean"))
    own = F.col("good") / F.col("n_labelled")
    error = F.sqrt(F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(0.01)) / F.col("n_labelled"))
    differs = (nodes.filter("size(prefix) > 0 and element_at(prefix, -1) != '*'")
               .withColumn("parent", F.expr("slice(prefix, 1, size(prefix) - 1)")).join(parents, ["host", "parent"])
               .filter(F.abs(own - F.col("mean")) > DISTINCT * error))
    # What leads to such a branch stays as well.
    return differs.select("host", F.explode(_prefixes("prefix")).alias("prefix")).distinct()


def _purity(placed: DataFrame) -> DataFrame:
    """Smoothed purity of each template."""
    templates = placed.groupBy("host", "template").agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("good"))
    hosts = templates.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    overall = total.good / total.n if total.n else 1.0
    smooth = lambda good, n, above: (F.col(good) + PRIOR_PAGES * above) / (F.col(n) + PRIOR_PAGES)
    return (templates.join(hosts, "host")
            .select("host", "template", smooth("good", "n", smooth("host_good", "host_n", F.lit(overall))).alias("purity")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = labelled_pages(*(read(spark, folder, name) for name in ("pages", "documents", "labels")))
    return judge_urls(pages, label=F.col("label"))
