"""Which URLs to allow: fixed rules first, then a classifier of hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (3, 4, 5)
BUCKETS = 1 << 16
MOST_LABELLED = 20_000

# Made-up host names with words that are typical of unwanted sites: gambling, pills, adult content, adverts, link farms.
UNWANTED_HOSTS = """
online-casino casino-royal best-casino-bonus slots-casino casinos win-big win-cash instant-win lucky-win jackpot
poker-stars-bonus free-poker sports-bets bets-now bets365 best-bets bet-online betting-tips free-bet free-spins
cheap-viagra cheap-meds cheap-watches buy-pills diet-pills pills-online pills-shop no-prescription-pharmacy
adult-videos adult-chat adult-dating adult-cams adultfriend xxx-tube free-xxx hot-xxx sex-cams porn-hub porn-tube
ads-server ads-click ads banner-ads popup-ads ad-tracker ads-network click-tracker track-user tracking-pixel tracker
pixel-track spam-links spam-blog spamsite link-farm content-farm seo-farm backlink-farm free-followers free-gift-cards
crypto-doubler fast-loans payday-loans free-download-crack warez-keygen
""".split()

# Made-up host names of ordinary sites.
WANTED_HOSTS = """
city-library public-library national-museum art-museum science-museum history-society university college-physics
math-department chemistry-notes biology-lab open-courses learn-french language-school primary-school teachers
daily-news evening-news morning-post weather-report local-weather radio-station tribune gazette herald journal
garden-tips flower-garden bird-watching hiking-trails mountain-guide river-walks travel-notes train-times old-maps
home-cooking bread-recipes soup-kitchen tea-house wine-region farmers-market bakery orchard dairy
linux-kernel python-docs code-review software-notes database-design web-standards open-data statistics compiler
town-council parliament ministry-health hospital dentist fire-brigade police-museum post-office tax-office
football-club chess-club running-group swimming cycling yoga orchestra choir theatre cinema poetry novels translation
photography architecture woodwork pottery knitting sewing model-trains astronomy telescope geology fossils climate
family-tree wedding-songs children-stories toys puzzle riddles encyclopedia dictionary thesaurus forum wiki archive
""".split()

_PATHS = ["", "/", "/en/12", "/de/340.html", "/fr/7/", "/es/56", "/index.html", "/2021/05/page"]
_PREFIXES = ["", "www.", "blog.", "m."]
_SUFFIXES = [".example.com", ".example.org", ".example.net"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, unwanted``: the made-up hosts above, each with a few usual prefixes, endings and paths."""
    rows = []
    for unwanted, hosts in ((1, UNWANTED_HOSTS), (0, WANTED_HOSTS)):
        for i, host in enumerate(hosts):
            for j in range(4):
                place = f"{_PREFIXES[j]}{host}{_SUFFIXES[(i + j) % 3]}{_PATHS[(3 * i + j) % 8]}"
                rows.append((f"https://{place}", unwanted))
    return spark.createDataFrame(rows, "url string, unwanted int")


def url_host(url: Column) -> Column:
    """The host, with its port: what follows the first ``://``, with ``A``-``Z`` lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _features(urls: DataFrame) -> DataFrame:
    """Add ``__features``: which n-grams of letters the host, between marks for its ends, and the path have.

    An n-gram of the host never counts as one of the path.
    """
    letters = {"h": F.concat(F.lit("^"), F.col("host"), F.lit("$")), "p": F.col("path")}
    found = []
    for mark, text in letters.items():
        urls = urls.withColumn(f"__{mark}", F.split(text, ""))
        for n in SIZES:
            urls = NGram(n=n, inputCol=f"__{mark}", outputCol=f"__{mark}{n}").transform(urls)
            found.append(F.transform(f"__{mark}{n}", lambda gram: F.concat(F.lit(mark), gram)))
    urls = urls.withColumn("__grams", F.concat(*found))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="__grams", outputCol="__features").transform(urls)


def fit_url_model(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> LogisticRegressionModel:
    """Logistic regression of ``unwanted`` (0 or 1) on the n-grams of ``url``.

    At most ``most_labelled`` rows are used, picked by a hash of the url; rows with a null label are
    ignored, and a null url counts as an empty one.
    """
    url = F.col("url")
    rows = labelled.where("unwanted is not null").orderBy(F.xxhash64("url"), "url").limit(most_labelled)
    parts = rows.select(url_host(url).alias("host"), url_path(url).alias("path"), F.col("unwanted").cast("double").alias("__label"))
    model = LogisticRegression(
        featuresCol="__features", labelCol="__label", regParam=0.005, standardization=False, maxIter=60
    )
    return model.fit(_features(parts).select("__features", "__label"))


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.  The rules become one expression,
    which suits a list of up to some hundreds.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith(f".{domain}")
        fitting.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def judge_urls(
    pages: DataFrame,
    model: LogisticRegressionModel,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    block_from: float = 0.5,
) -> DataFrame:
    """``<id>, host, path, rule, unwanted, verdict`` for every row, in one pass without a shuffle.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, and otherwise ``block`` where
    the model's chance ``unwanted`` is at least ``block_from``.  A null url, or one without ``://``, has an empty host and
    path and is judged by the model.  Null and repeated ids stay as they are; an empty table gives an empty result.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    scored = model.transform(_features(parts))
    rule = rule_for(F.col("host"), F.col("path"), [*block, *allow])
    judged = scored.select("id", "host", "path", rule.alias("rule"), vector_to_array("probability")[1].alias("unwanted"))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block)).otherwise(F.col("unwanted") >= block_from)
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).withColumnRenamed("id", id_col)
