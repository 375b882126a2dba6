"""URL filters: site rules decide first, a small address model decides the rest.

A rule names a host and the start of a path, such as ``example.net/en/``; it fits the host and
all of its subdomains, and the longest fitting rule wins. Addresses without a rule are scored by
logistic regression on hashed character n-grams of host and path, fitted to a small table of
labelled addresses. All steps are built-in expressions; the fitted weights are one literal array.

A null address, or one without ``://``, has an empty host and path, fits no rule and is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed features, and the lengths of the n-grams that they stand for.
BUCKETS, LENGTHS = 2048, (3, 4, 5)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    site: str  # host, a slash, and the start of the path without its own slash
    verdict: str  # allow or block


SITE_RULES = [
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
]

# Labelled addresses for the model, invented on reserved example domains: kinds of sites worth
# keeping for a text corpus, and kinds that are not.
ALLOWED = """
news.example.com/world/2024/03/election-results         encyclopedia.example.org/wiki/photosynthesis
library.example.org/catalogue/history                   museum.example.net/exhibitions/painting
university.example.org/research/papers/biology          docs.example.com/manual/getting-started
blog.example.com/2023/11/travel-notes                   recipes.example.net/soup/tomato
forum.example.org/t/how-to-repair-a-bicycle/812         journal.example.com/science/article/55
radio.example.net/programmes/interview                  weather.example.org/report/monday
books.example.com/reviews/novel                         school.example.org/lessons/mathematics
city.example.net/council/minutes/2022                   health.example.com/articles/sleep
garden.example.org/plants/roses                         physics.example.com/waves/introduction
www.example.com/about                                   www.example.org/archive/page/12
www.example.net/index.html                              example.com/en/contact
example.org/de/artikel/4711                             example.net/fr/histoire/moyen-age
smith.example.com/essays/walking                        garcia.example.org/es/poemas/3
mueller.example.net/de/werkstatt                        rossi.example.com/it/cucina/pane
village.example.org/events/market                       railway.example.com/timetable/north
theatre.example.net/season/spring                       orchestra.example.org/concerts/2021
software.example.com/release-notes/2.4                  developer.example.org/reference/strings
law.example.org/cases/1998/117                          economy.example.com/analysis/inflation
birds.example.net/species/heron                         mountain.example.com/routes/ridge
football.example.com/league/table                       chess.example.org/openings/sicilian
language.example.net/grammar/verbs                      philosophy.example.org/essays/ethics
m.example.com/story/83021                               m.example.org/2019/07/14/harvest
en.example.org/wiki/Lighthouse                          fr.example.net/articles/fromage
data.example.org/statistics/population                  church.example.com/parish/history
kitchen.example.com/bread/rye                           harbour.example.net/ships/arrivals
astronomy.example.org/planets/saturn                    medicine.example.com/guidelines/asthma
parliament.example.org/debates/2020-05-11               hospital.example.net/departments/surgery
""".split()
BLOCKED = """
casino.example.com/slots/free-spins                     online-casino.example.net/poker/jackpot
casino-games.example.org/roulette/bonus                 poker-bonus.example.com/casino/welcome
sports-bet.example.net/betting/odds                     betting.example.org/bet/slots
cheap-pills.example.org/viagra/order-now                pharmacy-pills.example.com/cheap/cialis
viagra.example.net/buy/pills                            weight-loss-pills.example.com/buy-now
xxx-videos.example.com/adult/cams                       porn.example.net/xxx/free
adult-dating.example.com/hot/singles                    live-sex-cams.example.org/adult/chat
porn-tube.example.com/videos/sex                        escort-girls.example.net/adult/sex
free-download.example.net/crack/keygen.exe              torrent.example.org/warez/full-version
cracked-software.example.com/keygen/download            warez.example.net/torrent/free-download
ads.example.com/click/banner                            adserver.example.net/ads/redirect
tracker.example.net/pixel/click                         ads-network.example.org/tracking/banner
click-tracking.example.com/redirect/ads                 banner-ads.example.org/adclick
payday-loans.example.com/apply-now                      fast-loans.example.org/payday/cash
free-credit.example.net/loans/cash-now                  easy-cash.example.com/earn-money/fast
replica-watches.example.org/buy/cheap                   cheap-replica-bags.example.com/outlet/sale
seo-links.example.net/buy/backlinks                     link-farm.example.org/backlinks/seo
buy-backlinks.example.com/cheap/seo                     spam-links.example.net/seo/links
win-prize.example.com/free/iphone                       free-prize.example.org/winner/claim-now
spam.example.org/promo/offer-click                      spam-offers.example.com/promo/claim
phishing.example.net/verify/account-login               account-verify.example.com/login/password
malware.example.org/download/setup.exe                  free-antivirus.example.net/malware/scan.exe
crypto-doubler.example.com/free-bitcoin                 free-bitcoin.example.net/earn/bonus
shop-cart.example.com/cart/checkout                     coupon-deals.example.org/discount/buy-now
""".split()


def _buckets(address: Column) -> Column:
    """The distinct hashed n-grams of an address."""

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(address) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(address, i, F.lit(n)))

    return F.array_distinct(F.transform(F.concat(*map(grams, LENGTHS)), lambda gram: F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")))


def fit_addresses(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and bucket weights from a small table of ``address`` and ``label`` (1: block)."""
    present = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda b: F.array_contains("buckets", b).cast("double"))
    rows = labelled.select(F.col("label").cast("double").alias("label"), _buckets(F.col("address")).alias("buckets"))
    rows = rows.select("label", array_to_vector(present).alias("features"))
    model = LogisticRegression(regParam=0.003, maxIter=50, standardization=False).fit(rows)
    return model.intercept, model.coefficients.toArray().tolist()


def filter_urls(
    pages: DataFrame, rules: list[SiteRule] = SITE_RULES, labelled: DataFrame | None = None, *,
    key: str = "page_id", url: str = "url", threshold: float = 0.5,
) -> DataFrame:
    """``key``, ``host``, ``path``, the ``rule`` that fits (or null), ``score`` and ``verdict``.

    ``score`` is the model's probability that the address should be blocked.
    """
    if labelled is None:
        known = [(a, 0) for a in ALLOWED] + [(a, 1) for a in BLOCKED]
        labelled = pages.sparkSession.createDataFrame(known, "address string, label int")
    intercept, weights = fit_addresses(labelled)

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(pages[url].cast("string"), _PARTS, group), F.lit(""))

    rows = pages.select(pages[key].alias(key), F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site in sorted(rules, key=lambda r: (len(r.site), r.site)):
        host, _, path = site.site.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))
        rule, verdict = F.when(fits, site.site).otherwise(rule), F.when(fits, site.verdict).otherwise(verdict)
    table = F.lit(weights)
    logit = F.aggregate("buckets", F.lit(intercept), lambda total, b: total + F.get(table, b))
    rows = rows.withColumns({"rule": rule, "ruled": verdict, "buckets": _buckets(F.concat("host", "path"))})
    rows = rows.withColumn("score", F.when(F.col("host") == "", 0.0).otherwise(1 / (1 + F.exp(-logit))))
    own = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return rows.select(key, "host", "path", "rule", "score", F.coalesce("ruled", own).alias("verdict"))
