"""Judge URLs: explicit rules first, then gradient-boosted trees on what a URL looks like.

The trees see the length, depth, digit share, entropy and parameter count of a
URL, and how often labelled URLs under the same host suffixes were unwanted.
Everything is DataFrame operations and Spark's own trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.tables import without, working_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Host and path of a URL; the host follows the first "://".
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

SHAPE = ("length", "host_length", "depth", "host_depth", "digits", "hyphens", "entropy", "parameters")
SUFFIXES = (1, 2, 3)


def host_of(url: Column) -> Column:
    """The host (with its port) in lower case; empty without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """The path as written, up to a query or fragment; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all hosts below it when the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_shape(urls: DataFrame) -> DataFrame:
    """Add the lexical features and the host's suffixes of ``url``. A null URL has those of an empty one."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    host = host_of(F.col("url"))

    def times(part: Column) -> Column:
        return F.length(url) - F.length(F.replace(url, part, F.lit("")))

    spread = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, letter: total + F.when(
        F.length(letter) > 0, times(letter) / size * F.log2(size / F.greatest(times(letter) / F.length(letter), F.lit(1))))
        .otherwise(0.0))
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length(host),
        "depth": F.regexp_count(path_of(F.col("url")), F.lit("/[^/]")), "host_depth": F.regexp_count(host, F.lit(r"\.")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size, "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": spread, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        **{f"suffix_{k}": F.substring_index(host, ".", -k) for k in SUFFIXES}})


@dataclass
class UrlModel:
    """Unwanted shares of host suffixes, and trees; without trees, one answer for all."""

    suffixes: DataFrame
    usual: float
    trees: GBTClassificationModel | None

    def inputs(self, urls: DataFrame) -> DataFrame:
        """The features of ``urls`` as one vector; an unknown suffix has the usual share."""
        shaped = url_shape(urls)
        for k in SUFFIXES:
            # one row per suffix of the bounded training sample
            known = F.broadcast(self.suffixes.select(F.col("suffix").alias(f"suffix_{k}"), F.col("share").alias(f"share_{k}")))
            shaped = shaped.join(known, f"suffix_{k}", "left").fillna(self.usual, [f"share_{k}"])
        columns = [*SHAPE, *[f"share_{k}" for k in SUFFIXES]]
        return VectorAssembler(inputCols=columns, outputCol="features").transform(shaped)

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``unwanted``, the probability that a URL is; all columns of ``urls`` are kept."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(self.usual))
        rows = urls.select(F.struct(*without(urls, {"unwanted"})).alias("row"), "url")
        judged = self.trees.transform(self.inputs(rows))
        return judged.select("row.*", vector_to_array("probability")[1].alias("unwanted"))


def fit_urls(labelled: DataFrame, sample: int = 20_000, trees: int = 20, depth: int = 4) -> UrlModel:
    """Learn from rows of ``url`` and ``unwanted`` (1 or 0).

    At most ``sample`` distinct rows are used, chosen by hash. Half of them
    give the suffix shares and the other half the trees, so the trees learn how
    far shares of other URLs can be trusted. Rows with nulls teach nothing.
    With labels of one kind, or none, every URL gets the same answer.
    """
    order = F.xxhash64(F.lit("urls"), "url")
    chosen = working_table(labelled.where("url is not null and unwanted is not null")
                           .select("url", F.col("unwanted").cast("double")).distinct()
                           .orderBy(order, "unwanted").limit(sample)
                           .withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "url"), F.lit(2))), "url-sample")
    counted = {r.half: r for r in chosen.groupBy("half").agg(F.count("*").alias("n"), F.sum("unwanted").alias("bad")).collect()}
    rows, bad = sum(r.n for r in counted.values()), sum(r.bad for r in counted.values())
    usual = float(bad / rows) if rows else 0.0
    host = host_of(F.col("url"))
    suffix = F.explode(F.array_distinct(F.array(*[F.substring_index(host, ".", -k) for k in SUFFIXES])))
    shares = working_table(chosen.where("half = 0").select(suffix.alias("suffix"), "unwanted").groupBy("suffix")
                           .agg(((F.sum("unwanted") + usual) / (F.count("*") + 1)).alias("share")), "url-suffixes")
    model = UrlModel(shares, usual, None)
    learns = counted.get(1)
    if learns and 0 < learns.bad < learns.n:
        features = model.inputs(chosen.where("half = 1")).select("features", F.col("unwanted").alias("label"))
        model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(features.coalesce(4))
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel, most: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` and ``verdict`` (allow or block) to rows with a ``url``.

    The longest fitting rule decides; without one, URLs whose ``unwanted``
    probability is above ``most`` are blocked. Columns of those names are
    replaced, all others kept. A null URL has an empty host and path, fits no
    rule and is judged like an empty text.
    """
    scored = model.score(pages)
    scored = scored.select(*without(scored, {"host", "path", "rule", "verdict"}))
    scored = scored.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    scored = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_score = F.when(F.col("unwanted") > most, F.lit("block")).otherwise(F.lit("allow"))
    return scored.withColumn("verdict", F.coalesce(by_rule, by_score))
