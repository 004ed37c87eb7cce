"""Allow and block rules for URLs.

A rule names a host, with all its subdomains, and the beginning of a path.
Each URL is expanded into the expressions that could be such a rule: its host
and every parent domain, each with the beginnings of its path.  They meet the
rules in an equi-join on the first digits of a digest.  The full digest then
confirms a match, and the longest rule decides.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.frames import saved

#: Hexadecimal digits of a digest on which expressions and rules are joined.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path of a URL; both are empty if it is null or holds no ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rules_of(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A rules table of (host, path, verdict) for ``judge``; a long list is better kept as a table."""
    rows = ", ".join("(" + ", ".join("'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'" for x in rule) + ")" for rule in rules)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS rules(host, path, verdict)")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every row of ``urls``.

    ``rules`` has host, path (empty, or beginning with ``/``) and verdict
    (``allow`` or ``block``).  Returns id, host, path, rule (host and path of
    the longest rule that fits, else null) and verdict (that of the rule, else
    ``default``).  Of rules with the same length the one with the longer host
    wins, and of equal rules the one that blocks.  Rules with a null or empty
    host, a null or relative path, or no verdict fit nothing.  Every row is
    judged for itself, also if ids are null or repeated.
    """
    host, path = host_and_path(F.col(url_col))
    rows = saved(urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id()))

    usable = rules.where("host != '' AND (path = '' OR path LIKE '/%') AND verdict IS NOT NULL")
    lowered = usable.select(F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    listed = lowered.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))  # "block" comes after "allow"
    listed = listed.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))

    # What rules look like bounds the expressions: at most as many as the longest rule has characters and labels.
    # Beginnings that end in "/" are told apart from others, because few URLs have one at a given length.
    size, is_folder = F.length("rule_path"), F.col("rule_path").endswith("/")
    shapes = lowered.agg(
        F.max(F.size(F.split("rule_host", "[.]"))).alias("labels"), F.collect_set(F.when(is_folder, size)).alias("folders"), F.collect_set(F.when(~is_folder, size)).alias("others")
    ).first()
    labels = F.split("host", "[.]")
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shapes["labels"] or 1))), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")
    )
    lengths = lambda found: F.array(*[F.lit(n) for n in sorted(found)]).cast("array<int>")
    begins = F.concat(
        F.filter(lengths(shapes["folders"]), lambda n: F.substring(F.col("path"), n, F.lit(1)) == "/"),
        F.filter(lengths(shapes["others"]), lambda n: n <= F.length("path")),
    )
    expressions = (
        rows.where("host != ''").select("row", "path", F.explode(parents).alias("parent"), begins.alias("begins"))
        .select("row", "parent", F.explode("begins").alias("n"), "path")
        .select("row", _digest(F.col("parent"), F.substring(F.col("path"), F.lit(1), F.col("n"))).alias("found"))
    )
    short = lambda c: F.substring(c, 1, SHORT)
    hits = expressions.join(listed, short("found") == short("digest")).where("found = digest")
    longest = F.max(F.struct((F.length("rule_host") + size).alias("size"), F.length("rule_host").alias("host_size"), F.concat("rule_host", "rule_path").alias("rule"), "verdict"))
    decided = hits.groupBy("row").agg(longest.alias("best")).select("row", "best.rule", "best.verdict")
    return rows.join(decided, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
