"""Allow and block lists for URLs, found through each rule's rarest literal token.

Every rule is a pattern with a verdict. It is filed under the one of its literal tokens
that is rarest among the URLs at hand. A URL's own tokens fetch the rules filed under them,
and only those rules run their regular expression, so the cost per URL hardly depends on
the number of rules. Each distinct URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.tables import read_table

#: The site rules of the crawl: verdict, host with its subdomains, and what the path begins with.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Words in the names of hosts that serve adverts and trackers.
ADVERT_WORDS = ["ads", "adserver", "tracker", "tracking", "doubleclick", "banner", "banners"]


def _quoted(text: Column) -> Column:
    """A pattern for just this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from a table of ``verdict``, ``host`` and ``path``, however long it is.

    A rule fits all URLs of the host and its subdomains whose path starts with ``path``, and
    the longest one wins. The last token of the path may go on in a URL (``/en/1`` fits
    ``/en/12``), so only those before it can be looked up.
    """
    host = F.lower("host")
    whole = F.regexp_replace("path", "[A-Za-z0-9]*$", "")
    return sites.select(
        "verdict", F.concat(host, "path").alias("name"), F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(F.concat(host, "path"))).alias("pattern"),
        F.regexp_extract_all(F.lower(F.concat(host, whole)), F.lit("[a-z0-9]+"), 0).alias("literals"),
        (F.length(F.concat("host", "path")) + 1_000).alias("rank"), F.lit(True).alias("named"))


def host_word_rules(words: DataFrame) -> DataFrame:
    """Weak rules from a table of ``verdict`` and ``word``: for hosts with that whole word, where no site rule
    fits. They aren't named as the rule that decided."""
    pattern = F.concat(F.lit("^(?:[^/]*[^a-z0-9/])?"), _quoted(F.lower("word")), F.lit("(?![a-z0-9])"))
    return words.select("verdict", F.lower("word").alias("name"), pattern.alias("pattern"), F.array(F.lower("word")).alias("literals"),
                        F.lit(1).alias("rank"), F.lit(False).alias("named"))


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _table(spark: SparkSession, names: list[str], rows: list[tuple]) -> DataFrame:
    """A small table of constants."""
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in rows))))


def crawl_rules(spark: SparkSession) -> DataFrame:
    """The crawl's own rules: its sites, then hosts of adverts."""
    return site_rules(_table(spark, ["verdict", "host", "path"], SITE_RULES)).unionByName(
        host_word_rules(_table(spark, ["verdict", "word"], [("block", word) for word in ADVERT_WORDS])))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` is a table as made by :func:`site_rules`: patterns for ``host/path``, each with
    lower-case ``literals`` that every match contains. Of the rules that fit, the one of
    highest ``rank`` decides; ``rule`` is its name if it is ``named``. URLs that no rule fits
    are allowed. A null URL or one without ``://`` has an empty host and path; it is allowed too.
    """
    pages = pages.select(F.col(id_column).alias("page_id"), host_of(F.col(url_column)).alias("host"),
                         path_of(F.col(url_column)).alias("path"))
    urls = pages.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("address", F.concat("host", "path"))
    urls = urls.select("host", "path", "address", "n", F.explode(F.array_distinct(
        F.split(F.lower("address"), "[^a-z0-9]+"))).alias("token"))

    rules = rules.withColumn("id", F.xxhash64("verdict", "name", "pattern", "rank"))
    terms = rules.select("id", F.explode(F.array_distinct("literals")).alias("token"))
    seen = urls.join(terms.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.sum("n").alias("n"))
    filed = terms.join(seen, "token", "left").groupBy("id").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), F.col("token"))).alias("token"))
    won = urls.join(rules.join(filed, "id"), "token").where(F.regexp_like("address", F.col("pattern"))).groupBy("host", "path").agg(
        F.max(F.struct("rank", "name", "verdict", "named")).alias("won"))
    return pages.join(won, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("won.named"), F.col("won.name")).alias("rule"),
        F.coalesce("won.verdict", F.lit("allow")).alias("verdict"))


def judged_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL by the crawl's rules."""
    return judge_urls(read_table(spark, folder, "pages"), crawl_rules(spark))
