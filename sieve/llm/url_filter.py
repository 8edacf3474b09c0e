"""URL filtering: explicit rules first, boosted trees on lexical features for the rest.

A rule such as ``example.net/en/`` covers its host, all subdomains and every path that
starts with its own; of several, the longest wins.  URLs without a rule are judged by
gradient-boosted trees trained on the URLs that have one.  The features look at the
address only: length, depth, digits, entropy, parameters, and how labelled URLs of other
hosts with the same ending were judged.  Everything runs as DataFrame expressions and MLlib.

Defined results: a null URL or one without ``://`` has an empty host and path.  Where
the rules label only one class, that class is the verdict; where they label nothing,
URLs are allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import written

ALLOW, BLOCK = "allow", "block"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = (
    "length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "last_label_blocked", "last_two_blocked",
)
CRAWL_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _endings(host: Column) -> Column:
    """The host and all parent domains: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """struct(size, rule, verdict) of the longest rule that covers the address, else null.

    ``rules`` is configuration held in the plan: a lookup by host keeps the work per URL
    at the number of its parent domains, however many rules there are.
    """
    by_host: dict[str, list[Column]] = {}
    for rule, verdict in rules.items():
        rule_host, slash, rule_path = rule.partition("/")
        entry = F.struct(
            F.lit(slash + rule_path).alias("path"), F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")
        )
        by_host.setdefault(rule_host.lower(), []).append(entry)
    if not by_host:
        return F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    lookup = F.create_map(*(x for h, entries in by_host.items() for x in (F.lit(h), F.array(*entries))))
    none = F.array().cast("array<struct<path: string, size: int, rule: string, verdict: string>>")
    found = F.flatten(F.transform(_endings(host), lambda h: F.coalesce(F.try_element_at(lookup, h), none)))
    fitting = F.filter(found, lambda r: F.startswith(path, r["path"]))
    return F.array_max(F.transform(fitting, lambda r: F.struct(r["size"].alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls(url, host, path, ...)`` with the features of the address itself."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
            "digit_ratio": (F.length(url) - F.length(F.translate(url, "0123456789", ""))) / size,
            "entropy": entropy,
            "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "last_label": F.substring_index("host", ".", -1),
            "last_two": F.substring_index("host", ".", -2),
        }
    )


def with_ending_statistics(urls: DataFrame) -> DataFrame:
    """Add the smoothed share of blocked URLs among other hosts' labelled ones with the same ending.

    An ending whose labelled URLs all share one verdict tells nothing about URLs that no rule
    covers, so it counts as unknown (0.5), as does one that only the URL's own host has.
    """
    for ending in ("last_label", "last_two"):
        by_host = urls.where("label is not null").groupBy(ending, "host").agg(F.sum("label").alias("own_blocked"), F.count("*").alias("own"))
        both = by_host.groupBy(ending).agg(F.sum("own_blocked").alias("all_blocked"), F.sum("own").alias("all"))
        both = both.where("all_blocked > 0 and all_blocked < all")
        others = lambda every, own: F.col(every) - F.coalesce(own, F.lit(0))
        share = (others("all_blocked", "own_blocked") + 1) / (others("all", "own") + 2)
        urls = (
            urls.join(both, ending, "left")
            .join(by_host, [ending, "host"], "left")
            .withColumn(f"{ending}_blocked", F.coalesce(share, F.lit(0.5)))
            .drop("own_blocked", "own", "all_blocked", "all")
        )
    return urls


def judged_urls(
    pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url", training_rows: int = 20_000
) -> DataFrame:
    """(id, host, path, rule, verdict, block_score) per row; the score is null where a rule decides.

    The trees are fitted on about ``training_rows`` of the labelled URLs, chosen by hash.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    )
    ruled = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "label", F.when(F.col("match").isNotNull(), (F.col("match.verdict") == BLOCK).cast("double"))
    )
    rows = written(with_ending_statistics(lexical_features(ruled)), "url-features")
    labelled = rows.where("label is not null")
    n, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < blocked < n:
        turn = F.pmod(F.xxhash64("url", "id"), F.lit(1_000_000))
        sample = labelled.where(turn < F.lit(int(1_000_000 * min(1.0, training_rows / n)) + 1))
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=10, maxDepth=4, seed=7)
        model = trees.fit(written(assemble.transform(sample).select("label", "features"), "url-training"))
        score = vector_to_array(F.col("probability"))[1]
        scored = model.transform(assemble.transform(rows)).withColumn("block_score", score)
    else:
        scored = rows.withColumn("block_score", F.lit(1.0 if n and blocked else 0.0))
    by_trees = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_trees).alias("verdict"),
        F.when(F.col("match").isNull(), F.col("block_score")).alias("block_score"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to keep by their address: rules first, trained trees for the rest."""
    return judged_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), CRAWL_RULES)
